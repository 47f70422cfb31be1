"""Score texts for toxicity with a classifier trained by weak supervision.

1. Words and word beginnings that are much commoner in toxic than in clean
   labelled texts are dealt into lexicons. Each lexicon votes toxic where the
   text holds one of its terms; pattern voters look at how many terms a text
   holds and how densely.
2. A generative label model finds, without labels, how often each voter votes on
   toxic and on clean texts, and how much voters repeat each other. It turns each
   text's votes into the probability of being toxic.
3. A linear classifier on the terms learns these probabilities.

The models are fitted on at most ``MAX_LABELLED`` labelled texts, picked by a
hash of their ids. Every text is scored as a whole.
"""

from __future__ import annotations

import math
import re
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fairsketch.llm.tables import saved

WORDS = re.compile(r"[^\W\d_]+")
#: Lengths of word beginnings that count as terms beside the whole word.
STEMS = (4, 5)
MAX_LABELLED = 20_000
MAX_TERMS = 4096
#: Terms that may get into the lexicons by chance. The more terms are judged, the more evidence each has to show.
CHANCE_TERMS = 10
#: Rarer terms can't show enough evidence, so they don't count as judged.
MIN_SEEN = 5
LEAST_EVIDENCE = 11
LEXICONS = 12
MAX_REMEMBERED = 500_000


def terms_of(word: str) -> list[str]:
    return [word + "$", *[word[:n] for n in STEMS if len(word) >= n]]


def held_out(id_col: str = "doc_id") -> Column:
    """The fifth of the ids that no label is learned from."""
    return F.coalesce(F.crc32(F.col(id_col).cast("string")) % 5 == 0, F.lit(False))


@dataclass
class ToxicityModel:
    """A weight for each term that a text holds, and the score's offset."""

    weights: dict[str, float] = field(default_factory=dict)
    offset: float = -20.0

    def __post_init__(self) -> None:
        self._of_word: dict[str, tuple[str, ...]] = {}

    def terms(self, text: str) -> set[str]:
        """The model's terms in a text."""
        found: set[str] = set()
        known = self._of_word
        for word in set(WORDS.findall(text.lower())):
            terms = known.get(word)
            if terms is None:
                if len(known) >= MAX_REMEMBERED:
                    known.clear()
                terms = known[word] = tuple(t for t in terms_of(word) if t in self.weights)
            if terms:
                found.update(terms)
        return found

    def score(self, text: str) -> float:
        z = self.offset + sum(self.weights[t] for t in sorted(self.terms(text)))
        return 1 / (1 + math.exp(-max(-30.0, min(30.0, z))))


def label_model(votes: np.ndarray, rounds: int = 50) -> np.ndarray:
    """Probability of the toxic class for each row of 0/1 votes.

    Expectation maximisation over a hidden class, from the share of votes as a
    start. Voters whose votes go together within a class share their weight.
    """
    n, m = votes.shape
    toxic = np.clip(votes.mean(axis=1) * 2, 0.02, 0.98)
    weight = np.ones(m)
    for step in range(rounds):
        total = toxic.sum()
        rate = np.stack([(1 - toxic) @ votes + 0.1, toxic @ votes + 0.1]) / np.array([[n - total + 1], [total + 1]])
        rate = rate.clip(1e-4, 1 - 1e-4)
        if step >= 5:
            rest = (votes - rate[0] - np.outer(toxic, rate[1] - rate[0])) / np.sqrt(
                (np.outer(1 - toxic, rate[0] * (1 - rate[0])) + np.outer(toxic, rate[1] * (1 - rate[1]))).mean(axis=0)
            )
            together = np.clip(rest.T @ rest / n, 0, 1)
            np.fill_diagonal(together, 1)
            weight = 1 / together.sum(axis=1)
        prior = np.clip(total / n, 1e-4, 1 - 1e-4)
        z = math.log(prior / (1 - prior)) + np.log((1 - rate[1]) / (1 - rate[0])) @ weight
        z = z + votes @ (weight * np.log(rate[1] * (1 - rate[0]) / (rate[0] * (1 - rate[1]))))
        toxic = 1 / (1 + np.exp(-z.clip(-30, 30)))
    return toxic


def linear_weights(rows: np.ndarray, columns: np.ndarray, wanted: np.ndarray, n_terms: int) -> tuple[np.ndarray, float]:
    """Logistic regression of probabilities on the terms each row holds (row and column numbers of the ones)."""
    weight, offset = np.zeros(n_terms), 0.0
    speed, offset_speed = np.full(n_terms, 1e-8), 1e-8
    for _ in range(400):
        z = offset + np.bincount(rows, weight[columns], len(wanted))
        off = 1 / (1 + np.exp(-z.clip(-30, 30))) - wanted
        slope = np.bincount(columns, off[rows], n_terms) + 0.05 * weight
        speed += slope * slope
        offset_speed += off.sum() ** 2
        weight -= 0.5 * slope / np.sqrt(speed)
        offset -= 0.5 * off.sum() / math.sqrt(offset_speed)
    return weight, offset


def fit_toxicity(
    docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", max_labelled: int = MAX_LABELLED
) -> ToxicityModel:
    """Fit on ``docs`` whose ids ``labels`` marks as ``toxic`` 0 or 1; other labels are ignored.

    Without a toxic or without a clean example the model finds nothing toxic.
    """
    labels = labels.select(F.col(id_col).alias("id"), "toxic").where("id is not null and toxic in (0, 1)").distinct()
    share = max_labelled / max(1, labels.count())
    picked = labels.where(F.pmod(F.xxhash64("id"), F.lit(1_000_000)) < int(min(1.0, 0.98 * share) * 1_000_000))
    texts = docs.select(F.col(id_col).alias("id"), F.coalesce(text_col, F.lit("")).alias("text"))

    @F.arrow_udf("array<string>")
    def all_terms(column: pa.Array) -> pa.Array:
        found = [{t for w in set(WORDS.findall(x.as_py().lower())) for t in terms_of(w)} for x in column]
        return pa.array([list(x) for x in found], pa.list_(pa.string()))

    @F.arrow_udf("long")
    def sketch(column: pa.Array) -> pa.Array:
        found = []
        for text in column.cast(pa.binary()):
            w = text.as_py().split()
            found.append(min(xxhash.xxh64_intdigest(b" ".join(w[i : i + 4])) for i in range(max(1, len(w) - 3))) >> 1)
        return pa.array(found, pa.int64())

    # Safe to broadcast: the rows picked are bounded by max_labelled. Of texts with the same least
    # shingle one is kept, as words that near copies repeat would look telling.
    marked = texts.join(F.broadcast(picked), "id").groupBy(sketch("text").alias("sketch")).agg(
        F.min(F.struct("id", "toxic", "text")).alias("one")
    ).select("one.*")
    marked = saved(marked, "labelled_texts")
    held = marked.select("toxic", F.explode(all_terms("text")).alias("term"))
    sizes = dict(marked.groupBy("toxic").count().collect())
    if len(sizes) < 2:
        return ToxicityModel()
    counts = held.groupBy("term").agg(F.sum("toxic").alias("t"), F.sum(1 - F.col("toxic")).alias("c"))
    odds = F.log((F.col("t") + 0.5) / (sizes[1] + 1)) - F.log((F.col("c") + 0.5) / (sizes[0] + 1))
    # Likelihood ratio against a term that doesn't care for the class.
    usual, seen = sizes[1] / (sizes[0] + sizes[1]), F.col("t") + F.col("c")
    evidence = 2 * (
        F.col("t") * F.log(F.greatest("t", F.lit(1)) / (seen * usual))
        + F.col("c") * F.log(F.greatest("c", F.lit(1)) / (seen * (1 - usual)))
    )
    judged = saved(counts.where(seen >= MIN_SEEN), "judged_terms")
    # By chance, evidence of x shows in about one of exp(x / 2) terms.
    least = max(LEAST_EVIDENCE, 2 * math.log(max(1, judged.count()) / CHANCE_TERMS))
    telling = judged.where((odds >= 2.5) & (evidence >= least))
    lexicon = [r.term for r in telling.orderBy(F.desc("t"), "term").limit(MAX_TERMS).collect()]
    if not lexicon:
        return ToxicityModel()
    place = {t: k for k, t in enumerate(lexicon)}
    finder = ToxicityModel(dict.fromkeys(lexicon, 0.0))

    @F.arrow_udf("array<string>")
    def known_terms(column: pa.Array) -> pa.Array:
        return pa.array([sorted(finder.terms(x.as_py())) for x in column], pa.list_(pa.string()))

    sample = marked.select("id", known_terms("text").alias("terms"), F.length("text").alias("chars")).orderBy("id", "chars").collect()
    lists = [np.array([place[t] for t in r.terms], np.int64) for r in sample]
    rows, columns = np.repeat(np.arange(len(lists)), [len(x) for x in lists]), np.concatenate(lists)
    votes = np.zeros((len(sample), LEXICONS + 3))
    votes[rows, columns % LEXICONS] = 1
    held_terms = np.bincount(rows, minlength=len(sample))
    chars = np.array([r.chars for r in sample])
    votes[:, LEXICONS] = held_terms >= 2
    votes[:, LEXICONS + 1] = held_terms >= 4
    votes[:, LEXICONS + 2] = held_terms * 1000 >= np.maximum(chars, 1)
    weight, offset = linear_weights(rows, columns, label_model(votes), len(lexicon))
    return ToxicityModel(dict(zip(lexicon, weight.tolist())), float(offset))


def with_toxicity(docs: DataFrame, model: ToxicityModel, text_col: str = "text") -> DataFrame:
    """``docs`` with ``score`` (0 to 1) and ``predicted`` (1 from 0.5); null texts score as empty ones.

    Columns named like a result are replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        return pa.array([shared.value.score(t.as_py()) for t in texts], pa.float64())

    return docs.withColumn("score", score(F.coalesce(text_col, F.lit("")))).withColumn(
        "predicted", (F.col("score") >= 0.5).cast("int")
    )
