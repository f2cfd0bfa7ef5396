"""Global running totals, ranks and exact quantiles without a single-partition window.

A window with no ``partitionBy`` moves the whole table into one task.  Here a running
total over an ordering is computed in three steps:

1. Cut the ordering into range buckets.  Edges come from ``percentile_approx`` per
   group, so buckets are about equal in size whatever the value distribution, and their
   number grows with the group's rows.
2. Total each bucket (a small table: groups x buckets rows) and turn the totals into
   exclusive prefix offsets.
3. Run the window within ``(group, bucket)`` partitions and add the bucket's offset,
   joined back from the small offsets table with a broadcast.

``group_cols`` must have few distinct values (columns of a table, labels, strata): the
edge and offset tables hold one row per group and bucket, which bounds what is
broadcast.  Inputs with many repeated values should first be collapsed to one row per
distinct value with a count (``value_histogram``), which also removes hot-value skew.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Rows of a group that one task orders, and the most buckets of a group for each shuffle partition of
#: the session.  A group too large for both gets larger buckets; the results stay the same.
BUCKET_ROWS = 20_000
BUCKETS_PER_PARTITION = 4
#: Edges are looked up in two steps: first among chunks of this many, then within one.
CHUNK = 64
_CONST = "_all"


def with_range_bucket(df: DataFrame, group_cols: Sequence[str], order_col: str, name: str) -> DataFrame:
    """``df`` with the range bucket of each row: an int that rises with ``order_col`` within a group.

    Rows with equal values share a bucket.  What is broadcast is one row of edges per group.
    """
    if not group_cols:
        return with_range_bucket(df.withColumn(_CONST, F.lit(0)), [_CONST], order_col, name).drop(_CONST)
    most = BUCKETS_PER_PARTITION * int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    # as one SQL text, because a Column for each of thousands of numbers takes seconds to build
    probs = ", ".join(f"{i / most}D" for i in range(1, most))
    sketch = df.groupBy(*group_cols).agg(
        F.expr(f"percentile_approx(`{order_col}`, array({probs}), {max(10_000, 4 * most)})").alias("_q"),
        F.count(F.lit(1)).alias("_rows"))
    # every step-th quantile is an edge
    step = F.greatest(F.lit(1), F.floor(F.lit(most * BUCKET_ROWS) / F.col("_rows")))
    edges = sketch.withColumn("_step", step).select(
        *group_cols, F.filter("_q", lambda e, i: (i + 1) % F.col("_step") == 0).alias("_edges"))
    starts = F.when(F.size("_edges") > 0, F.sequence(F.lit(1), F.size("_edges"), F.lit(CHUNK))).otherwise(
        F.array().cast("array<int>"))
    chunks = edges.select(*group_cols, F.transform(starts, lambda i: F.slice("_edges", i, CHUNK)).alias("_chunks"))
    passed = F.size(F.filter("_chunks", lambda c: F.element_at(c, -1) < F.col(order_col)))
    within = F.size(F.filter(F.get("_chunks", F.col("_passed")), lambda e: e < F.col(order_col)))
    return df.join(F.broadcast(chunks), list(group_cols)).withColumn("_passed", passed).withColumn(
        name, F.col("_passed") * CHUNK + F.coalesce(within, F.lit(0))).drop("_chunks", "_passed")


def value_histogram(df: DataFrame, group_cols: Sequence[str], value_col: str, count_name: str = "n") -> DataFrame:
    """One row per group and distinct non-null value with its count (combined map-side)."""
    return (
        df.where(F.col(value_col).isNotNull())
        .groupBy(*group_cols, value_col)
        .agg(F.count(F.lit(1)).alias(count_name))
    )


def running_totals(
    df: DataFrame,
    group_cols: Sequence[str],
    order_col: str,
    sum_cols: Sequence[str],
    tiebreak: Sequence[str] = (),
    suffix: str = "_cum",
) -> DataFrame:
    """Add ``{c}{suffix}``: the inclusive running sum of ``c`` in ``order_col`` order within groups.

    Rows with equal ``order_col`` are ordered by ``tiebreak``; without a tiebreak they should
    be unique within the group (as after ``value_histogram``).
    """
    groups = list(group_cols)
    work = df
    if not groups:
        work = work.withColumn(_CONST, F.lit(0))
        groups = [_CONST]
    bucketed = with_range_bucket(work, groups, order_col, "_bucket")
    totals = bucketed.groupBy(*groups, "_bucket").agg(*[F.sum(F.col(c)).alias(c) for c in sum_cols])
    prev = Window.partitionBy(*groups).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(
        *groups, "_bucket", *[F.coalesce(F.sum(F.col(c)).over(prev), F.lit(0)).alias(f"_off_{c}") for c in sum_cols]
    )
    within = (
        Window.partitionBy(*groups, "_bucket")
        .orderBy(F.col(order_col), *[F.col(t) for t in tiebreak])
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    out = bucketed.join(F.broadcast(offsets), [*groups, "_bucket"]).select(
        *[F.col(c) for c in bucketed.columns],
        *[(F.sum(F.col(c)).over(within) + F.col(f"_off_{c}")).alias(f"{c}{suffix}") for c in sum_cols],
    ).drop("_bucket")
    if _CONST in out.columns:
        out = out.drop(_CONST)
    return out


def exact_quantiles(
    df: DataFrame, group_cols: Sequence[str], value_col: str, probs: Sequence[float]
) -> DataFrame:
    """Exact quantiles with linear interpolation (position ``p (n - 1)``), nulls skipped.

    Returns ``(*group_cols, p, value, n)``; groups whose values are all null are absent.
    """
    groups = list(group_cols)
    hist = value_histogram(df, groups, value_col, "_n")
    cum = running_totals(hist, groups, value_col, ["_n"])
    key = groups or []
    sizes = (cum.groupBy(*key).agg(F.sum("_n").alias("n")) if key
             else cum.agg(F.sum("_n").alias("n")))
    prob_arr = F.array(*[F.lit(float(p)) for p in probs])
    targets = sizes.select(*key, "n", F.explode(prob_arr).alias("p")).select(
        *key, "n", "p",
        (F.col("p") * (F.col("n") - 1)).alias("_pos"),
    ).select(
        *key, "n", "p", "_pos",
        F.floor("_pos").cast("long").alias("_lo"),
        F.ceil("_pos").cast("long").alias("_hi"),
    )
    ranked = cum.select(*key, F.col(value_col).cast("double").alias("_v"),
                        (F.col("_n_cum") - F.col("_n")).alias("_before"), F.col("_n_cum").alias("_upto"))

    def value_at(rank_col: str, name: str) -> DataFrame:
        t = targets.select(*key, "p", F.col(rank_col).alias("_r"))
        cond = [ranked["_before"] <= t["_r"], t["_r"] < ranked["_upto"]]
        if key:
            cond += [ranked[k] == t[k] for k in key]
        joined = F.broadcast(t).join(ranked, cond)
        return joined.select(*[t[k] for k in key], t["p"], ranked["_v"].alias(name))

    lo = value_at("_lo", "_vlo")
    hi = value_at("_hi", "_vhi")
    out = targets.join(lo, [*key, "p"]).join(hi, [*key, "p"]).select(
        *key,
        "p",
        (F.col("_vlo") + (F.col("_pos") - F.col("_lo")) * (F.col("_vhi") - F.col("_vlo"))).alias("value"),
        "n",
    )
    return out


def hash_order(seed: int, *cols: str | Column) -> Column:
    """A deterministic pseudo-random ordering key from a seed and the row's key columns."""
    return F.xxhash64(F.lit(int(seed)), *[F.col(c) if isinstance(c, str) else c for c in cols])


def ranked_by_hash(df: DataFrame, group_cols: Sequence[str], key_cols: Sequence[str], seed: int,
                   rank_name: str = "_rank") -> DataFrame:
    """0-based rank of each row within its group in seeded hash order (independent of partitioning)."""
    with_h = df.withColumn("_h", hash_order(seed, *key_cols)).withColumn("_one", F.lit(1))
    cum = running_totals(with_h, group_cols, "_h", ["_one"], tiebreak=list(key_cols))
    return cum.withColumn(rank_name, F.col("_one_cum") - 1).drop("_h", "_one", "_one_cum")


def group_sizes(df: DataFrame, group_cols: Sequence[str], name: str = "_size") -> DataFrame:
    return df.groupBy(*group_cols).agg(F.count(F.lit(1)).alias(name))
