"""Frequency and sketch queries over a directory of tables.

Items are the ``stream_lines`` values, one per distinct ``seq`` (a replayed
delivery counts once); a value is valid when, trimmed of white space, it is an
optional sign and ASCII digits within the signed 64-bit range, and invalid
values are skipped. Sketch parameters come from ``hash_params`` by spec id.

Every function takes ``(spark, data_dir, ...)`` and returns a DataFrame.
"""

from __future__ import annotations

import math
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fairsketch.operators import admission, frequency
from fairsketch.operators.sketches import (
    SketchSpec,
    count_min_cells,
    count_min_estimates,
    count_sketch_estimates,
    estimates,
    load_specs,
    single,
    sketch_cells,
    specs_to_df,
)
from fairsketch.plans.workspace import new_run_dir, work_root
from fairsketch.sources import tables
from fairsketch.sources.item_lines import parse_items

DEFAULT_SPEC = "d5_w64"
DEFAULT_K = 10
DEFAULT_THRESHOLD = 10_000


def _items(spark: SparkSession, data_dir: str) -> DataFrame:
    return parse_items(tables.stream_lines(spark, data_dir)).select("batch_id", "item")


def _freqs(spark: SparkSession, data_dir: str) -> DataFrame:
    return frequency.item_frequencies(_items(spark, data_dir))


def _freqs_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact counts computed once and checkpointed, for queries that read them several times.

    Parsing and de-duplicating the stream is the costly part of every
    frequency query; queries that derive a cut-off, sketches and estimates
    from the counts read this one materialized table instead of repeating
    that work per use. The checkpoint lives in the shared checkpoint folder,
    so it survives the loss of an executor.
    """
    work_root(spark)  # a clear error when no shared checkpoint folder is set
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    # Spread the counts by item over the session's shuffle width before the
    # checkpoint, so the hashing and estimating that follow (D rows per item)
    # run in parallel even when adaptive execution would pack a small table
    # into one partition.
    return _freqs(spark, data_dir).repartition(parts, "item").checkpoint(eager=True)


def _spec(spark: SparkSession, data_dir: str, spec_id: str) -> SketchSpec:
    return load_specs(tables.hash_params(spark, data_dir), [spec_id])[spec_id]


def _all_specs(spark: SparkSession, data_dir: str) -> list[SketchSpec]:
    return list(load_specs(tables.hash_params(spark, data_dir)).values())


# ------------------------------------------------------------------ stream lines


def parse_item_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid deliveries as integer items: ``seq, batch_id, arrived_at, item``."""
    return parse_items(tables.stream_lines(spark, data_dir))


def replay_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deliveries received more than once."""
    return frequency.replay_audit(tables.stream_lines(spark, data_dir).select("seq", "batch_id"))


def late_arrival_profile(spark: SparkSession, data_dir: str, late_after_seconds: float = 60.0) -> DataFrame:
    """Per source and hour of arrival: deliveries, how many arrived late and by how much."""
    return frequency.late_arrival_profile(tables.stream_lines(spark, data_dir), late_after_seconds)


def item_line_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per batch: rows received, replayed copies, invalid and valid deliveries."""
    return frequency.item_line_rejects(tables.stream_lines(spark, data_dir).select("seq", "batch_id", "value"))


def batch_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Size and distinct-item count of every batch with valid items."""
    return frequency.batch_profile(_items(spark, data_dir), tables.stream_lines(spark, data_dir).count())


def admit_batches(spark: SparkSession, data_dir: str, threshold: int = DEFAULT_THRESHOLD) -> DataFrame:
    """Which batches a threshold admits, with their size and the items before them."""
    return admission.admit_batches(_items(spark, data_dir), threshold)


# ------------------------------------------------------------------ exact counts


def item_frequencies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact count of every distinct item."""
    return _freqs(spark, data_dir)


def item_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream length, distinct items and the largest item."""
    return frequency.item_summary(_freqs(spark, data_dir))


def heavy_hitters(spark: SparkSession, data_dir: str, k: int = DEFAULT_K) -> DataFrame:
    """Top-K items by exact count, ties included."""
    return frequency.heavy_hitters(_freqs_table(spark, data_dir), k)


def prime_residue_collisions(spark: SparkSession, data_dir: str, prime: int = 8191) -> DataFrame:
    """Residues modulo the hash prime shared by two or more distinct items."""
    return frequency.prime_residue_collisions(_freqs(spark, data_dir), prime)


# ------------------------------------------------------------------ sketches


def count_min_build(spark: SparkSession, data_dir: str, spec_id: str = DEFAULT_SPEC) -> DataFrame:
    """Non-zero Count-Min cells: ``row_id, bucket, value``."""
    spec = _spec(spark, data_dir, spec_id)
    return single(sketch_cells(_freqs(spark, data_dir), [spec]), "cm")


def count_sketch_build(spark: SparkSession, data_dir: str, spec_id: str = DEFAULT_SPEC) -> DataFrame:
    """Non-zero Count Sketch cells: ``row_id, bucket, value``."""
    spec = _spec(spark, data_dir, spec_id)
    return single(sketch_cells(_freqs(spark, data_dir), [spec]), "cs")


def _hourly_cells(spark: SparkSession, data_dir: str, spec: SketchSpec) -> DataFrame:
    """Both sketches of every hour of arrival: ``hour, spec_id, sketch, row_id, bucket, value``."""
    hour = F.expr("batch_id div 3600").alias("hour")
    per_hour = _items(spark, data_dir).groupBy(hour, "item").agg(F.count(F.lit(1)).alias("freq"))
    return sketch_cells(per_hour, [spec], keys=["hour"])


def count_min_by_hour(spark: SparkSession, data_dir: str, spec_id: str = DEFAULT_SPEC) -> DataFrame:
    """One Count-Min sketch per hour of arrival: ``hour, row_id, bucket, value``."""
    spec = _spec(spark, data_dir, spec_id)
    cells = _hourly_cells(spark, data_dir, spec)
    return cells.where(F.col("sketch") == "cm").select("hour", "row_id", "bucket", "value")


def count_sketch_by_hour(spark: SparkSession, data_dir: str, spec_id: str = DEFAULT_SPEC) -> DataFrame:
    """One Count Sketch per hour of arrival: ``hour, row_id, bucket, value``.

    Count Sketches add cell by cell like Count-Min, so summing the hours of a
    span gives the Count Sketch of that span.
    """
    spec = _spec(spark, data_dir, spec_id)
    cells = _hourly_cells(spark, data_dir, spec)
    return cells.where(F.col("sketch") == "cs").select("hour", "row_id", "bucket", "value")


def sketch_merge_check(spark: SparkSession, data_dir: str, spec_id: str = DEFAULT_SPEC) -> DataFrame:
    """Every cell of the whole stream's sketches beside the sum of that cell over the hourly sketches.

    ``sketch, row_id, bucket, whole_value, merged_value, n_hours, same``; a row
    that is not the ``same`` means that hourly sketches can't be added up.
    """
    spec = _spec(spark, data_dir, spec_id)
    cell = ["sketch", "row_id", "bucket"]
    whole = sketch_cells(_freqs(spark, data_dir), [spec]).select(*cell, F.col("value").alias("whole_value"))
    merged = _hourly_cells(spark, data_dir, spec).groupBy(*cell).agg(
        F.sum("value").alias("merged_value"), F.count(F.lit(1)).alias("n_hours")
    )
    values = {c: F.coalesce(c, F.lit(0)).cast("long") for c in ("whole_value", "merged_value", "n_hours")}
    both = whole.join(merged, cell, "full").withColumns(values)
    return both.where("whole_value != 0 or merged_value != 0").withColumn(
        "same", F.col("whole_value") == F.col("merged_value")
    )


def second_moment_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stream's second frequency moment, exact and as every spec's Count Sketch estimates it.

    A sketch row's estimate is the sum of its squared cells; the spec's is the
    upper median of its rows. One row per spec, also for an empty stream.
    """
    specs = _all_specs(spark, data_dir)
    freqs = _freqs_table(spark, data_dir)
    f2 = F.coalesce(freqs.agg(F.sum(F.col("freq") * F.col("freq"))).scalar(), F.lit(0)).cast("long")
    squares = (
        sketch_cells(freqs, specs).where(F.col("sketch") == "cs")
        .groupBy("spec_id", "row_id").agg(F.sum(F.col("value") * F.col("value")).alias("moment"))
    )
    rows = _spec_table(spark, specs).select("spec_id", "depth", F.explode(F.expr("sequence(0, depth - 1)")).alias("row_id"))
    moments = F.sort_array(F.collect_list(F.coalesce("moment", F.lit(0)).cast("long")))
    per_spec = rows.join(squares, ["spec_id", "row_id"], "left").groupBy("spec_id", "depth").agg(moments.alias("moments"))
    report = per_spec.select("spec_id", f2.alias("f2"), F.get("moments", F.expr("cast(depth div 2 as int)")).alias("estimate"))
    return report.withColumn("rel_error", F.try_divide(F.abs(F.col("estimate") - F.col("f2")), F.col("f2")).cast("double"))


def _probe_estimates(spark: SparkSession, data_dir: str, spec: SketchSpec) -> DataFrame:
    freqs = _freqs_table(spark, data_dir)
    probes = tables.probe_items(spark, data_dir)
    cells = sketch_cells(freqs, [spec])
    est = estimates(probes.select("item").distinct(), cells, [spec])
    return (
        probes.join(est, "item", "left")
        .join(freqs, "item", "left")
        .select("probe_id", "item", F.coalesce("freq", F.lit(0)).alias("freq"), "cm_estimate", "cs_estimate")
    )


def count_min_estimate(spark: SparkSession, data_dir: str, spec_id: str = DEFAULT_SPEC) -> DataFrame:
    """Count-Min estimate of every probe item."""
    est = _probe_estimates(spark, data_dir, _spec(spark, data_dir, spec_id))
    return est.select("probe_id", "item", F.col("cm_estimate").alias("estimate"))


def count_sketch_estimate(spark: SparkSession, data_dir: str, spec_id: str = DEFAULT_SPEC) -> DataFrame:
    """Count Sketch estimate of every probe item."""
    est = _probe_estimates(spark, data_dir, _spec(spark, data_dir, spec_id))
    return est.select("probe_id", "item", F.col("cs_estimate").alias("estimate"))


def probe_error_report(spark: SparkSession, data_dir: str, spec_id: str = DEFAULT_SPEC) -> DataFrame:
    """Exact count, both estimates and their relative errors for every probe item."""
    est = _probe_estimates(spark, data_dir, _spec(spark, data_dir, spec_id))

    def rel(c: str):
        return F.when(F.col("freq") > 0, F.abs(F.col(c) - F.col("freq")) / F.col("freq"))

    return est.select(
        "probe_id",
        "item",
        "freq",
        "cm_estimate",
        "cs_estimate",
        rel("cm_estimate").alias("cm_rel_error"),
        rel("cs_estimate").alias("cs_rel_error"),
    )


def _count_min_of_all(freqs: DataFrame, spec: SketchSpec) -> DataFrame:
    """``item, estimate`` of every counted item; the items are not shuffled again."""
    return count_min_estimates(freqs.select("item"), count_min_cells(freqs, spec).checkpoint(), spec)


def count_min_top_k(spark: SparkSession, data_dir: str, spec_id: str = DEFAULT_SPEC, k: int = DEFAULT_K) -> DataFrame:
    """Items whose Count-Min estimate reaches the K-th largest estimate."""
    est = _count_min_of_all(_freqs_table(spark, data_dir), _spec(spark, data_dir, spec_id))
    return frequency.top_k_with_ties(est.withColumnRenamed("estimate", "cm_estimate"), "cm_estimate", k)


def count_sketch_top_k(spark: SparkSession, data_dir: str, spec_id: str = DEFAULT_SPEC, k: int = DEFAULT_K) -> DataFrame:
    """Items whose Count Sketch estimate reaches the K-th largest estimate."""
    freqs, spec = _freqs_table(spark, data_dir), _spec(spark, data_dir, spec_id)
    est = count_sketch_estimates(freqs.select("item"), single(sketch_cells(freqs, [spec]), "cs").checkpoint(), spec)
    return frequency.top_k_with_ties(est.withColumnRenamed("estimate", "cs_estimate"), "cs_estimate", k)


def heavy_hitter_estimates(freqs: DataFrame, specs: list[SketchSpec], k: int) -> DataFrame:
    """Each heavy hitter with its exact count and both estimates, per spec."""
    hh = frequency.heavy_hitters(freqs, k)
    cells = sketch_cells(freqs, specs)
    est = estimates(hh.select("item"), cells, specs)
    return hh.join(est, "item").select("spec_id", "item", "freq", "cm_estimate", "cs_estimate")


def heavy_hitter_report(spark: SparkSession, data_dir: str, k: int = DEFAULT_K, spec_id: str = DEFAULT_SPEC) -> DataFrame:
    """Top-K heavy hitters with exact count and Count-Min and Count Sketch estimates."""
    rep = heavy_hitter_estimates(_freqs_table(spark, data_dir), [_spec(spark, data_dir, spec_id)], k)
    return rep.select("item", "freq", "cm_estimate", "cs_estimate")


def _errors(df: DataFrame) -> list:
    return [
        F.count(F.lit(1)).alias("n_heavy"),
        F.avg(F.abs(F.col("cm_estimate") - F.col("freq")) / F.col("freq")).alias("cm_error"),
        F.avg(F.abs(F.col("cs_estimate") - F.col("freq")) / F.col("freq")).alias("cs_error"),
    ]


def sketch_accuracy(spark: SparkSession, data_dir: str, k: int = DEFAULT_K, spec_id: str = DEFAULT_SPEC) -> DataFrame:
    """Mean relative error of both sketches on the top-K heavy hitters."""
    rep = heavy_hitter_estimates(_freqs_table(spark, data_dir), [_spec(spark, data_dir, spec_id)], k)
    return rep.agg(*_errors(rep))


def _spec_table(spark: SparkSession, specs: list[SketchSpec]) -> DataFrame:
    return spark.createDataFrame(
        [(s.spec_id, s.depth, s.width, s.prime) for s in specs],
        T.StructType(
            [
                T.StructField("spec_id", T.StringType()),
                T.StructField("depth", T.IntegerType()),
                T.StructField("width", T.IntegerType()),
                T.StructField("prime", T.LongType()),
            ]
        ),
    )


def sketch_spec_comparison(spark: SparkSession, data_dir: str, k: int = DEFAULT_K) -> DataFrame:
    """Sketch accuracy on the top-K heavy hitters for every hash specification."""
    specs = _all_specs(spark, data_dir)
    rep = heavy_hitter_estimates(_freqs_table(spark, data_dir), specs, k)
    per_spec = rep.groupBy("spec_id").agg(*_errors(rep))
    n_heavy = F.coalesce("n_heavy", F.lit(0)).cast("long").alias("n_heavy")
    return _spec_table(spark, specs).join(per_spec, "spec_id", "left").select(
        "spec_id", "depth", "width", "prime", n_heavy, "cm_error", "cs_error"
    )


def count_min_guarantee_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per spec, how often Count-Min overestimates stay within e*N/W."""
    specs = _all_specs(spark, data_dir)
    freqs = _freqs_table(spark, data_dir)
    n_items = freqs.agg(F.sum("freq")).scalar()
    cells = sketch_cells(freqs, specs).where("sketch = 'cm'").checkpoint()
    over = F.col("estimate") - F.col("freq")

    def measured(spec: SketchSpec) -> DataFrame:
        est = count_min_estimates(freqs, cells.where(F.col("spec_id") == spec.spec_id), spec)
        return est.agg(
            F.count(F.lit(1)).alias("n_distinct"),
            F.max(over).alias("max_over"),
            F.count_if(over <= F.lit(math.e) * n_items / spec.width).alias("within"),
        ).select(F.lit(spec.spec_id).alias("spec_id"), "*")

    # One narrow pass over the counts per spec; only each task's totals are shuffled.
    per_spec = reduce(DataFrame.union, map(measured, specs))
    counts = {c: F.coalesce(c, F.lit(0)).cast("long") for c in ("n_distinct", "within")}
    return _spec_table(spark, specs).select("spec_id").join(per_spec, "spec_id", "left").withColumns(counts).select(
        "spec_id", "n_distinct", "max_over", "within",
        F.try_divide("within", "n_distinct").cast("double").alias("share_within"),
    )


def approx_item_frequencies(
    spark: SparkSession,
    data_dir: str,
    seed: int = 7,
    depth: int = 5,
    width: int = 272,
    prime: int = 2_147_483_647,
    params_dir: str | None = None,
) -> DataFrame:
    """Count-Min estimate of every distinct item, with hash functions drawn by the job.

    The drawn parameters are written as a ``hash_params``-shaped table to
    ``params_dir`` (by default a fresh folder under the shared work folder),
    beside the result, so the estimates can be reproduced and extended.
    """
    spec = SketchSpec.draw("drawn", depth, width, seed, prime)
    out = params_dir or new_run_dir(spark, "approx_item_frequencies") + "/hash_params"
    specs_to_df(spark, [spec]).coalesce(1).write.mode("overwrite").parquet(out)
    return _count_min_of_all(_freqs_table(spark, data_dir), spec)
