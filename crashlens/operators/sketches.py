"""Approximate aggregates and sampling.

* :func:`approx_distinct_per_group` -- HyperLogLog++ distinct counts
  (Spark's ``approx_count_distinct``), mergeable across partitions.
* :func:`frequent_values` -- heavy hitters (Spark's ``approx_top_k``), in
  bounded memory whatever the number of distinct values.
* :func:`approx_quantiles` -- Greenwald-Khanna style ``percentile_approx``.
* :func:`stratified_sample` -- independent Bernoulli choice per row with a
  per-stratum probability.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def approx_distinct_per_group(df: DataFrame, group: str | Sequence[str], col: str,
                              rsd: float = 0.01, name: str = "approx_distinct") -> DataFrame:
    """Estimated distinct non-NULL ``col`` values per group (NULL group
    values form a group). ``rsd`` is the target relative standard error."""
    keys = [group] if isinstance(group, str) else list(group)
    return df.groupBy(*keys).agg(F.approx_count_distinct(col, rsd).cast("double").alias(name))


def frequent_values(df: DataFrame, col: str, support: float, name: str = "est_rows") -> DataFrame:
    """Values of ``col`` (NULL ignored, text compared exactly) that hold at
    least ``support`` of the non-NULL rows, with estimated row counts.

    One aggregation keeps a bounded sketch of frequent items and the row
    count. The sketch tracks 100 counters per value that could reach the
    support, so its error is small beside a quarter of the support, and that
    much is allowed for: no value at or above the support is missed.
    """
    items = int(4 / support)
    found = df.agg(F.count(col).alias("rows"), F.expr(f"approx_top_k({col}, {items}, {25 * items})").alias("top"))
    return (
        found.select("rows", F.inline("top"))
        .where(F.col("item").isNotNull() & (F.col("count") >= 0.75 * support * F.col("rows")))
        .select(F.col("item").alias(col), F.col("count").cast("double").alias(name))
    )


def approx_quantiles(values: DataFrame, col: str, quantiles: Sequence[float],
                     accuracy: int = 10_000) -> DataFrame:
    """One row per requested quantile: (q, value). ``q == 1.0`` is the
    exact maximum; others have a rank error of at most 1 / ``accuracy`` of
    the row count."""
    inner = [q for q in quantiles if q < 1.0]
    aggs = [F.max(col).alias("_max")]
    if inner:
        aggs.append(F.percentile_approx(col, list(inner), accuracy).alias("_qs"))
    row = values.agg(*aggs)
    pairs = [
        F.struct(F.lit(float(q)).alias("q"),
                 (F.col("_max") if q >= 1.0 else F.col("_qs")[inner.index(q)]).alias("value"))
        for q in quantiles
    ]
    return row.select(F.explode(F.array(*pairs)).alias("p")).select("p.q", "p.value")


def stratified_sample(df: DataFrame, stratum: str, fraction: float, row_id: Sequence[Column], seed: int = 42,
                      fractions: dict[str, float] | None = None) -> DataFrame:
    """Each row kept independently with its stratum's probability
    (``fractions`` overrides the default ``fraction`` for listed strata;
    the NULL stratum takes the default). The seed and ``row_id``, columns
    that tell rows apart, decide alone: how the input is split into tasks
    does not matter."""
    p = F.lit(float(fraction))
    if fractions:
        p = F.coalesce(F.create_map(*[F.lit(x) for kv in fractions.items() for x in kv])[F.col(stratum)], p)
    draw = F.shiftrightunsigned(F.xxhash64(F.lit(seed), *row_id), 11) / float(1 << 53)
    return df.where(draw < p)
