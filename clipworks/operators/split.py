"""Exact, repeatable stratified train / validation / test split and class weights.

Sizes are fixed by integer quotas (largest remainder per stratum), not by sampling, so the
split shares hold exactly.  Which rows of a stratum are taken follows a seeded hash order.

Scale: a stratum can hold a large share of the corpus, so no window is ever partitioned by
the stratum alone.  Each stratum is cut into ``buckets`` hash buckets; the per-bucket counts
(a table of at most strata x buckets rows) give each bucket's offset within its stratum, and
a row's rank is that offset plus its ``row_number`` inside its bucket.  The one window runs
over (stratum, bucket) partitions of about 1/buckets of a stratum each.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clipworks.functions.columns import pct

SPLITS = ("train", "validation", "test")


def _key_match(left: DataFrame, right: DataFrame, cols: list[str]) -> Column:
    cond = None
    for c in cols:
        term = left[c].eqNullSafe(right[c])
        cond = term if cond is None else cond & term
    return cond


def _largest_remainder(counts: DataFrame, count_col: str, total: Column, share_num: int, share_den: int, strata: list[str], out: str, singles_last: bool = True) -> DataFrame:
    """Add quota column ``out``: floor(c * n_sel / N) plus one leftover unit for the strata with the largest remainders.

    ``n_sel = ceil(N * share_num / share_den)`` and the quotas always add up to it.  With ``singles_last``
    strata with two or more rows take leftover units first, those with a single row only when units remain.
    Arithmetic is in DECIMAL(38,0) so products of large counts cannot overflow.
    ``counts`` is the small per-stratum table, so its unpartitioned windows are cheap.
    """
    all_rows = Window.partitionBy()
    c = F.col(count_col).cast("decimal(38,0)")
    n = F.sum(count_col).over(all_rows).cast("decimal(38,0)") if total is None else total.cast("decimal(38,0)")
    n_sel = F.expr(f"(_n * {share_num} + {share_den - 1}) div {share_den}")
    step = counts.withColumn("_n", n).withColumn("_sel", n_sel.cast("decimal(38,0)"))
    step = step.withColumn("_q", F.expr(f"({count_col} * _sel) div _n")).withColumn(
        "_r", F.expr(f"pmod(CAST({count_col} AS DECIMAL(38,0)) * _sel, _n)")
    )
    step = step.withColumn("_left", F.col("_sel") - F.sum("_q").over(all_rows))
    order = [F.desc("_r")] + [F.asc_nulls_first(s) for s in strata]
    if singles_last:
        order = [F.desc(F.least(F.col(count_col), F.lit(2)))] + order
    step = step.withColumn("_rk", F.row_number().over(Window.partitionBy().orderBy(*order)))
    extra = F.when(F.col("_rk") <= F.col("_left"), 1).otherwise(0)
    return step.withColumn(out, (F.col("_q") + extra).cast("bigint")).drop("_n", "_sel", "_q", "_r", "_left", "_rk")


def stratum_quotas(
    rows: DataFrame,
    strata: list[str],
    first_share: tuple[int, int] = (3, 10),
    second_share: tuple[int, int] = (1, 3),
    singles_last: bool = True,
) -> DataFrame:
    """Per stratum: rows ``c``, rows held out (``q_out``, ~30 %) and, of those, rows of the last split (``q_last``)."""
    counts = rows.groupBy(*strata).agg(F.count(F.lit(1)).alias("c"))
    step1 = _largest_remainder(counts, "c", None, first_share[0], first_share[1], strata, "q_out", singles_last)
    return _largest_remainder(step1, "q_out", None, second_share[0], second_share[1], strata, "q_last", singles_last)


def stratified_split(
    rows: DataFrame,
    key_cols: list[str],
    strata: tuple[str, ...] = ("class", "fold"),
    seed: int = 42,
    buckets: int = 1024,
    first_share: tuple[int, int] = (3, 10),
    second_share: tuple[int, int] = (1, 3),
    names: tuple[str, str, str] = SPLITS,
    singles_last: bool = True,
) -> DataFrame:
    """Label every row ``train`` / ``validation`` / ``test`` with exact per-stratum quotas.

    ``rows`` should be distinct.  About ``first_share`` of each stratum is held out (quota by
    largest remainder over the whole input), and ``second_share`` of the held-out rows go to the
    last split (same rule over the held-out counts).  Null stratum values form their own
    stratum.  The same input, seed and bucket count give the same labels.
    """
    strata = list(strata)
    h = F.xxhash64(*[F.col(c) for c in key_cols], F.lit(seed))
    ranked = rows.withColumn("_h", h).withColumn("_b", F.pmod(F.col("_h"), F.lit(buckets)))
    bucket_counts = ranked.groupBy(*strata, "_b").agg(F.count(F.lit(1)).alias("_bc"))
    offsets = bucket_counts.withColumn(
        "_off",
        F.coalesce(
            F.sum("_bc").over(
                Window.partitionBy(*strata).orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
            ),
            F.lit(0),
        ),
    )
    quotas = stratum_quotas(rows, strata, first_share, second_share, singles_last)
    offsets = offsets.join(quotas, _key_match(offsets, quotas, strata), "inner").select(
        *[offsets[s] for s in strata], "_b", "_off", "q_out", "q_last"
    )
    j = ranked.join(offsets, _key_match(ranked, offsets, strata) & (ranked["_b"] == offsets["_b"]), "inner").select(
        ranked["*"], "_off", "q_out", "q_last"
    )
    w = Window.partitionBy(*strata, "_b").orderBy("_h", *[F.asc_nulls_first(c) for c in key_cols])
    rank = F.col("_off") + F.row_number().over(w)
    train, validation, test = names
    label = F.when(rank <= F.col("q_last"), test).when(rank <= F.col("q_out"), validation).otherwise(train)
    return j.withColumn("split", label).drop("_h", "_b", "_off", "q_out", "q_last")


def split_shares(split_rows: DataFrame, names: tuple[str, ...] = SPLITS) -> DataFrame:
    """Rows and share of the total per split; every named split present, zero when empty."""
    spark = split_rows.sparkSession
    counts = split_rows.groupBy("split").agg(F.count(F.lit(1)).alias("_n"))
    all_names = spark.createDataFrame([(n, i) for i, n in enumerate(names)], "split string, _o int")
    j = all_names.join(counts, "split", "left").select("split", "_o", F.coalesce("_n", F.lit(0)).cast("bigint").alias("n"))
    total = F.sum("n").over(Window.partitionBy())
    return j.select("split", "n", pct(F.col("n"), total).alias("pct"), "_o").orderBy("_o").drop("_o")


def class_by_split(split_rows: DataFrame, names: tuple[str, ...] = SPLITS) -> DataFrame:
    """Rows per class in each split as columns, zero when none, plus the row total."""
    wide = split_rows.groupBy("class").pivot("split", list(names)).agg(F.count(F.lit(1)))
    cols = [F.coalesce(F.col(n), F.lit(0)).cast("bigint").alias(n) for n in names]
    out = wide.select("class", *cols)
    total = sum((F.col(n) for n in names[1:]), F.col(names[0]))
    return out.withColumn("total", total).orderBy("class")


def class_weights(train_rows: DataFrame, rare_below: float = 5.0, scarce_below: float = 8.0, rare_boost: float = 2.0, scarce_boost: float = 1.5) -> DataFrame:
    """Rarity-based class weights: balanced weight ``N / (K * n)`` boosted for rare and scarce classes."""
    counts = train_rows.groupBy("class").agg(F.count(F.lit(1)).alias("n"))
    all_rows = Window.partitionBy()
    n_total = F.sum("n").over(all_rows).cast("double")
    k = F.count(F.lit(1)).over(all_rows).cast("double")
    out = counts.withColumn("pct", F.col("n") * 100.0 / n_total).withColumn(
        "base_weight", n_total / (k * F.col("n"))
    )
    mult = F.when(F.col("pct") < rare_below, rare_boost).when(F.col("pct") < scarce_below, scarce_boost).otherwise(1.0)
    return (
        out.withColumn("multiplier", mult.cast("double"))
        .withColumn("weight", F.col("base_weight") * F.col("multiplier"))
        .select("class", "n", "pct", "base_weight", "multiplier", "weight")
        .orderBy("class")
    )


def weighted_rows(train_rows: DataFrame, weights: DataFrame) -> DataFrame:
    """Training rows with their class weight attached."""
    return train_rows.join(weights.select("class", "weight"), "class", "inner")


def weighted_split_summary(split_rows: DataFrame, weights: DataFrame) -> DataFrame:
    """Per (class, split): rows, the class's training weight, weighted rows and share of the split."""
    counts = split_rows.groupBy("class", "split").agg(F.count(F.lit(1)).alias("n"))
    j = counts.join(weights.select("class", "weight"), "class", "left")
    split_total = F.sum("n").over(Window.partitionBy("split"))
    return j.select(
        "class",
        "split",
        "n",
        "weight",
        (F.col("n") * F.col("weight")).alias("weighted_n"),
        pct(F.col("n"), split_total).alias("share"),
    )


def split_leakage(split_rows: DataFrame, names: tuple[str, ...] = SPLITS) -> DataFrame:
    """Source recordings (``fsID``) whose clips sit in more than one split, with clips per split.

    Slices of one recording share its sound, so a recording spread over training and
    evaluation splits inflates the measured accuracy.  One grouped aggregate by recording
    (combined map-side, so a recording holding a large share of the rows stays cheap).
    """
    counts = [F.count_if(F.col("split") == n).alias(n) for n in names]
    per = split_rows.where(F.col("fsID").isNotNull()).groupBy("fsID").agg(
        F.count(F.lit(1)).alias("clips"), F.count_distinct("split").alias("n_splits"), *counts
    )
    return per.where(F.col("n_splits") > 1).select("fsID", "clips", "n_splits", *names)
