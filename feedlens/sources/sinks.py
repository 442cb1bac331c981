"""Idempotent writes of date-partitioned output tables.

Every load replaces whole partitions: rerunning or retrying a load leaves the
same table, and partitions outside the load are untouched.  Spark's dynamic
partition overwrite replaces the partitions a write has rows for; a partition in
scope that now has no rows is replaced by an empty one, so stale rows of a date
whose input disappeared do not linger.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedlens import session


def _existing_partitions(spark: SparkSession, location: str, column: str, schema,
                         candidates: set[str]) -> set[str]:
    """Which of ``candidates`` are partitions with rows at ``location``.

    The filter on the partition column prunes the scan to those partitions, so
    the work is bounded by the load's own dates, not by the table's size.
    """
    if not session.path_exists(spark, location):
        return set()
    table = spark.read.schema(schema).parquet(location)
    rows = (table.where(F.col(column).cast("string").isin(sorted(candidates)))
            .select(column).distinct().collect())
    return {str(r[0]) for r in rows}


def replace_partitions(df: DataFrame, location: str, column: str,
                       in_scope: list | None = None, compact: bool = False) -> None:
    """Write ``df`` partitioned by ``column``, replacing only its partitions.

    ``in_scope`` lists partition values this load is responsible for; those that
    exist in the table but have no rows in ``df`` are emptied.  The values of
    ``df``'s partitions are collected to the driver, so ``column`` must be a
    low-cardinality key such as a date.

    ``compact`` writes each partition from a single task, one file per
    partition; use it only for tables whose partitions are small (a few
    hundred rows per date, such as slice or KPI tables).  Other tables are
    written as :func:`clustered_for_write` lays them out.
    """
    spark = df.sparkSession
    if in_scope:
        # Computed once for the write and once for the list of written values.
        df = df.persist()
    out = df.repartition(column) if compact else clustered_for_write(df, column)
    try:
        (out.write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy(column)
            .parquet(location))
        written = ({str(r[0]) for r in df.select(column).distinct().collect()}
                   if in_scope else set())
    finally:
        if in_scope:
            df.unpersist()
    stale = _existing_partitions(spark, location, column, df.schema,
                                 {str(v) for v in in_scope or ()} - written) if in_scope else set()
    if stale:
        empty = spark.createDataFrame([], df.drop(column).schema)
        for value in sorted(stale):
            empty.write.mode("overwrite").parquet(f"{location.rstrip('/')}/{column}={value}")


def stored_partitions(spark: SparkSession, location: str, column: str) -> set[str]:
    """Values of ``column`` that the table at ``location`` has partitions for; found from its folders alone."""
    if not session.path_exists(spark, location):
        return set()
    path = spark._jvm.org.apache.hadoop.fs.Path(location)
    entries = path.getFileSystem(spark._jsc.hadoopConfiguration()).listStatus(path)
    names = [entry.getPath().getName() for entry in entries]
    return {name.split("=", 1)[1] for name in names if name.startswith(f"{column}=")}


def append_partitions(df: DataFrame, location: str, column: str) -> None:
    """Add the partitions of ``df`` that the table does not have yet; stored ones are never touched.

    A repeated append therefore adds nothing, and one that was stopped half-way adds what is missing.
    """
    stored = stored_partitions(df.sparkSession, location, column)
    new = df.where(~F.col(column).cast("string").isin(sorted(stored))) if stored else df
    # New partitions only: overwriting them replaces what a failed attempt may have left.
    (new.repartition(column).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(column).parquet(location))


def clustered_for_write(df: DataFrame, column: str) -> DataFrame:
    """Lay rows out for a write partitioned by ``column``.

    Rows of the same value come together, so a table gets few files per partition
    however many tasks read the input.  Adaptive execution merges small
    partitions and splits large ones, so a busy date is written by several tasks.
    """
    return df.hint("rebalance", column)


def read_partitioned(spark: SparkSession, location: str) -> DataFrame:
    """Read a table written by :func:`replace_partitions`."""
    return spark.read.parquet(location)
