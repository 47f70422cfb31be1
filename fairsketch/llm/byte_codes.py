"""Whole numbers below 2**32 in one to four bytes each, their lengths in control bytes apart from the data.

A control byte holds the lengths of four numbers, two bits each, the first in
the lowest bits. Small numbers take one byte, so common things should have
small numbers. A table with the four lengths of every control byte decodes
whole arrays at once.
"""

from __future__ import annotations

import numpy as np

#: The lengths of the four numbers of every control byte.
LENGTHS = (np.arange(256)[:, None] >> np.array([0, 2, 4, 6]) & 3).astype(np.uint8) + 1
#: What remains of four bytes read at a number's place, by its length.
MASKS = np.array([0, 0xFF, 0xFFFF, 0xFFFFFF, 0xFFFFFFFF], np.uint32)


def pack(numbers: np.ndarray) -> tuple[bytes, bytes]:
    """Control bytes and data bytes of an array of numbers."""
    numbers = numbers.astype("<u4", copy=False)
    more = (numbers > 0xFF).astype(np.uint8) + (numbers > 0xFFFF) + (numbers > 0xFFFFFF)
    padded = np.zeros(-(-len(numbers) // 4) * 4, np.uint8)
    padded[: len(numbers)] = more
    four = padded.reshape(-1, 4)
    control = four[:, 0] | four[:, 1] << 2 | four[:, 2] << 4 | four[:, 3] << 6
    data = numbers.view(np.uint8).reshape(-1, 4)[np.arange(4) <= more[:, None]]
    return control.tobytes(), data.tobytes()


def unpack(control: bytes, data: bytes, n: int) -> np.ndarray:
    """The ``n`` numbers of such control and data bytes."""
    lengths = LENGTHS[np.frombuffer(control, np.uint8)].ravel()[:n]
    ends = np.cumsum(lengths, dtype=np.int64)
    if (int(ends[-1]) if n else 0) != len(data):
        raise ValueError("control bytes and data bytes don't belong together")
    room = data + bytes(3)
    four = np.ndarray(len(data), "<u4", room, strides=(1,))
    return four[ends - lengths] & MASKS[lengths]
