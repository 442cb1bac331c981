"""Exact cumulative counts over sorted values without a single-task sort.

Ranks (for Mann-Whitney) and exact quantiles need, for every distinct value, the
number of values below it within its group.  A window over the whole group
would put the group on one task, and one experiment or bucket may hold a third
of all rows.  Instead the distinct values are range-partitioned by (group keys,
value): each range is summed locally, the per-range totals (a table with one row
per range and key) give each range's offset, and the offset is added back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from feedlens import session


def counts_below_small(values: DataFrame, keys: list[str], value: str,
                       weight: str) -> DataFrame:
    """:func:`counts_below` for inputs whose size is fixed by parameters (such as
    a few hundred hash buckets): a plain running sum per key."""
    by_key = Window.partitionBy(*keys) if keys else Window
    below = F.sum(weight).over(by_key.orderBy(value).rowsBetween(Window.unboundedPreceding, -1))
    return values.withColumn("below", F.coalesce(below, F.lit(0)))


def counts_below(values: DataFrame, keys: list[str], value: str, weight: str,
                 ranges: int | None = None) -> DataFrame:
    """Add ``below``: the total ``weight`` of rows with the same ``keys`` and a
    smaller ``value``.

    ``values`` should hold one row per (keys, value), typically a count of equal
    values.  The range-partitioned table is checkpointed, so the range each row
    falls in is fixed before local sums and range totals are taken from it.
    """
    spark = values.sparkSession
    session.checkpoint_dir(spark)
    ranges = ranges or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranged = (values.repartitionByRange(ranges, *keys, value)
              .withColumn("_range", F.spark_partition_id())
              .checkpoint())
    unbounded = Window.unboundedPreceding
    local = ranged.withColumn(
        "_local_below",
        F.coalesce(F.sum(weight).over(Window.partitionBy(*keys, "_range").orderBy(value)
                                      .rowsBetween(unbounded, -1)), F.lit(0)))
    totals = ranged.groupBy(*keys, "_range").agg(F.sum(weight).alias("_range_total"))
    # One row per (keys, range): at most ranges + number of keys rows.
    by_key = Window.partitionBy(*keys) if keys else Window
    offsets = totals.withColumn(
        "_offset",
        F.coalesce(F.sum("_range_total").over(by_key.orderBy("_range")
                                              .rowsBetween(unbounded, -1)), F.lit(0)),
    ).drop("_range_total")
    # Keys may be NULL (a value of their own), so they match null-safely.
    lo, off = local.alias("lo"), offsets.alias("off")
    cond = [F.col(f"lo.{k}").eqNullSafe(F.col(f"off.{k}")) for k in [*keys, "_range"]]
    return (lo.join(off, cond)
            .select("lo.*", (F.col("off._offset") + F.col("lo._local_below")).alias("below"))
            .drop("_range", "_local_below"))
