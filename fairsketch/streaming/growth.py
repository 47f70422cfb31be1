"""How far a stream can grow before freshly drawn sketches misjudge its heavy hitters."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fairsketch.operators.admission import running_before
from fairsketch.operators.sketches import SketchSpec
from fairsketch.plans.workspace import new_run_dir
from fairsketch.sources import tables
from fairsketch.streaming.items import save_or_check_spec
from fairsketch.streaming.jobs import admit_from_stream, stored_streams, with_errors

THRESHOLDS = (10**3, 10**4, 10**5, 10**6, 10**7)
COLUMNS = (
    "threshold long, n_items long, n_distinct long, n_heavy long, cm_error double, cs_error double, "
    "cm_hashes array<array<long>>, bucket_hashes array<array<long>>, sign_hashes array<array<long>>"
)


def sketch_growth_job(
    spark: SparkSession,
    data_dir: str,
    thresholds: Sequence[int] = THRESHOLDS,
    depth: int = 5,
    width: int = 1024,
    k: int = 10,
    seed: int = 7,
    state_dir: str | None = None,
    available_now: bool = True,
    lines: DataFrame | None = None,
    seconds: float | None = None,
) -> DataFrame:
    """Both sketches' mean errors on the top-K items after each of several numbers of items.

    The stream, by default the stored one, is read once, until the largest
    threshold is reached, it ends or ``seconds`` are up. Every threshold admits
    whole batches while fewer items came before. The drawn hash parameters stand
    beside the result and are kept with the state, which refuses others.
    """
    if not thresholds or min(thresholds) <= 0:
        raise ValueError("thresholds must be > 0")
    thresholds = sorted(set(thresholds))
    state_dir = state_dir or new_run_dir(spark, "sketch_growth_job")
    spec = SketchSpec.draw("drawn", depth, width, seed)
    save_or_check_spec(spark, state_dir, spec)
    streams, source = [lines], None
    if lines is None:
        source = tables.stream_lines(spark, data_dir)
        streams = stored_streams(spark, data_dir, thresholds[-1], source, available_now)
    pairs, ledger = admit_from_stream(streams, state_dir, thresholds[-1], available_now, seconds, source)

    # The first threshold that admits a batch; all higher ones do too.
    sizes = running_before(ledger.groupBy("batch_id").agg(F.sum("size").alias("size")), "batch_id", "size")
    above = F.array(*[F.lit(t) for t in thresholds])
    levels = sizes.select("batch_id", F.size(F.filter(above, lambda t: t <= F.col("before"))).alias("level"))
    levels = levels.where(F.col("level") < len(thresholds))
    counts = pairs.join(levels, "batch_id").groupBy("item", "level").agg(F.sum("c").alias("freq"))
    path = f"{new_run_dir(spark, 'sketch_growth_job')}/item_counts"
    counts.write.partitionBy("level").parquet(path)
    counts = spark.read.schema("item long, freq long, level int").parquet(path)

    hashes = [[list(pair) for pair in role] for role in (spec.cm, spec.cs_bucket, spec.cs_sign)]
    rows = []
    for level, threshold in enumerate(thresholds):
        freqs = counts.where(F.col("level") <= level).groupBy("item").agg(F.sum("freq").alias("freq")).checkpoint()
        _, found = with_errors(freqs, spec, k)
        rows.append((threshold, *(found[c] for c in ("n_items", "n_distinct", "n_heavy", "cm_error", "cs_error")), *hashes))
    return spark.createDataFrame(rows, COLUMNS)
