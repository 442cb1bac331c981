"""Typed reads of the input tables.

Each table is a Parquet file or folder named after the table inside a data
directory.  Reads check the stored column types against the declared schema
(from the Parquet footer, before any data is read) and fail on a mismatch, so a
changed upstream type stops the job instead of silently changing results.  The
returned frame selects the declared columns only; Catalyst then prunes further
and pushes filters into the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from feedlens import schemas


class SchemaMismatchError(ValueError):
    """A source's columns or column types differ from the declared schema."""


def table_path(data_dir: str, name: str) -> str:
    """Location of table ``name`` inside ``data_dir``."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def check_schema(df: DataFrame, declared: T.StructType, name: str = "source") -> None:
    """Raise :class:`SchemaMismatchError` unless every declared column is present
    with its declared type."""
    actual = {f.name: f.dataType for f in df.schema.fields}
    problems = []
    for field in declared.fields:
        if field.name not in actual:
            problems.append(f"{field.name}: missing")
        elif actual[field.name] != field.dataType:
            problems.append(f"{field.name}: {actual[field.name].simpleString()} "
                            f"instead of {field.dataType.simpleString()}")
    if problems:
        raise SchemaMismatchError(f"{name} does not match its schema: " + "; ".join(problems))


def read_table(spark: SparkSession, data_dir: str, name: str,
               declared: T.StructType | None = None) -> DataFrame:
    """Read table ``name`` from ``data_dir`` with its declared columns and types."""
    declared = declared or schemas.TABLES[name]
    df = spark.read.parquet(table_path(data_dir, name))
    check_schema(df, declared, name)
    return df.select([f.name for f in declared.fields])


def scan_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """The feed log: one row per view or like."""
    return read_table(spark, data_dir, "feed_actions")


def scan_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The message log: one row per message sent."""
    return read_table(spark, data_dir, "message_actions")


def scan_dump_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw lines of the tab-separated feed exports."""
    return read_table(spark, data_dir, "feed_dump_lines")


def scan_campaigns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Registered marketing campaigns."""
    return read_table(spark, data_dir, "campaigns")


def scan_experiments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Registered A/B experiments."""
    return read_table(spark, data_dir, "experiments")


def read_tsv(spark: SparkSession, path: str, declared: T.StructType,
             null_value: str = "\\N", strict: bool = True) -> DataFrame:
    """Tab-separated files with a header row, typed by ``declared``; times are UTC.

    ``strict`` fails the read on a malformed row instead of silently turning it
    into NULLs; use :mod:`feedlens.sources.dumps` to quarantine bad lines instead.
    """
    return (spark.read.schema(declared)
            .option("sep", "\t").option("header", True).option("nullValue", null_value)
            .option("timestampFormat", "yyyy-MM-dd HH:mm:ss").option("timeZone", "UTC")
            .option("mode", "FAILFAST" if strict else "PERMISSIVE")
            .csv(path))


def run_query(spark: SparkSession, sql: str, tables: dict[str, DataFrame] | None = None,
              **params) -> DataFrame:
    """Run parameterised SQL over named frames.

    ``tables`` are temporary views under their keys while the text is analysed; views of the same
    names that the session has come back afterwards.  ``params`` bind as named parameters (``:name`` in
    the text, ``IDENTIFIER(:name)`` for a table), never by string pasting.
    """
    tables = tables or {}
    present = {table.name for table in spark.catalog.listTables() if table.isTemporary} & set(tables)
    earlier = {view: spark.table(view) for view in present}
    try:
        for view, frame in tables.items():
            frame.createOrReplaceTempView(view)
        return spark.sql(sql, args=params or None)
    finally:
        for view in tables:
            spark.catalog.dropTempView(view)
        for view, frame in earlier.items():
            frame.createOrReplaceTempView(view)
