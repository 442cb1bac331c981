"""Parsing of tab-separated feed exports.

Each export (``dump_id``) is stored one line per row.  Line 1 is a header naming
the columns in the export's own order (a leading byte-order mark is dropped, and
a column may be missing); every line loses one trailing carriage return; blank
lines are skipped.  Fields are split by tab and ``\\N`` means NULL.  A line
gets the first failing reason of: ``field_count``, ``bad_integer``, ``bad_time``,
``missing_key``; failing lines keep no typed values.

The header table has one row per export and is joined to the lines on
``dump_id``; adaptive execution broadcasts it while it is small.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feedlens import session
from feedlens.functions import dates
from feedlens.sources import sinks, tables

#: Columns of a feed export, in the feed log's order, with their types.
DUMP_COLUMNS = [
    ("user_id", "bigint"), ("post_id", "bigint"), ("action", "string"), ("time", "timestamp"),
    ("gender", "int"), ("age", "int"), ("country", "string"), ("city", "string"),
    ("os", "string"), ("source", "string"), ("exp_group", "int"),
]
PARSED_COLUMNS = ["dump_id", "line_no", *[c for c, _ in DUMP_COLUMNS], "reason"]
PARSED_SCHEMA = ", ".join(["dump_id bigint", "line_no int", *[f"{c} {k}" for c, k in DUMP_COLUMNS],
                           "reason string"])
BYTE_ORDER_MARK = "\ufeff"

_INTEGER = r"^-?[0-9]+\z"
_TIME = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\z"


def _strip_cr(line: Column) -> Column:
    return F.regexp_replace(line, r"\r\z", "")


def headers(lines: DataFrame) -> DataFrame:
    """``dump_id, names``: the column names of every export, from its line 1."""
    return (lines.where(F.col("line_no") == 1)
            .select("dump_id", F.split(F.regexp_replace(_strip_cr(F.col("line")), "^" + BYTE_ORDER_MARK, ""),
                                       "\t", -1).alias("names")))


def _field(name: str) -> Column:
    pos = F.array_position(F.col("names"), name).cast("int")
    value = F.when(pos > 0, F.element_at(F.col("fields"), F.greatest(pos, F.lit(1))))
    return F.when(value != F.lit("\\N"), value)


def _typed(value: Column, kind: str) -> Column:
    if kind == "timestamp":
        return F.try_to_timestamp(F.concat(value, F.lit("Z")), F.lit("yyyy-MM-dd HH:mm:ssX"))
    if kind == "string":
        return value
    return F.when(value.rlike(_INTEGER), value.try_cast(kind))


def parse_lines(lines: DataFrame, header_rows: DataFrame | None = None) -> DataFrame:
    """Parse non-header, non-blank lines into typed feed columns with a ``reason``.

    ``header_rows`` (``dump_id, names``) defaults to the headers found in ``lines``.
    """
    header_rows = header_rows if header_rows is not None else headers(lines)
    body = (lines.where(F.col("line_no") > 1)
            .withColumn("_text", _strip_cr(F.col("line")))
            .where(F.col("_text") != ""))
    split = (body.join(header_rows, "dump_id")
             .withColumn("fields", F.split(F.col("_text"), "\t", -1)))
    raw = {name: _field(name) for name, _ in DUMP_COLUMNS}
    typed = {name: _typed(raw[name], kind) for name, kind in DUMP_COLUMNS}
    bad_integer = F.lit(False)
    for name, kind in DUMP_COLUMNS:
        if kind in ("bigint", "int"):
            bad_integer = bad_integer | (raw[name].isNotNull() & typed[name].isNull())
    bad_time = raw["time"].isNotNull() & (~raw["time"].rlike(_TIME) | typed["time"].isNull())
    missing = typed["user_id"].isNull() | typed["post_id"].isNull() | typed["time"].isNull()
    reason = (F.when(F.size("fields") != F.size("names"), "field_count")
              .when(bad_integer, "bad_integer")
              .when(bad_time, "bad_time")
              .when(missing, "missing_key"))
    with_reason = split.select("dump_id", "line_no", "line", "exported_at",
                               *[typed[n].alias(n) for n, _ in DUMP_COLUMNS],
                               reason.alias("reason"))
    keep = F.col("reason").isNull()
    return with_reason.select("dump_id", "line_no", "line", "exported_at",
                              *[F.when(keep, F.col(n)).alias(n) for n, _ in DUMP_COLUMNS],
                              "reason")


def by_outcome(parsed: DataFrame, *extra: str) -> tuple[DataFrame, DataFrame]:
    """Parsed lines as rows of the feed log and, with text and reason, as failing lines."""
    good = parsed.where(F.col("reason").isNull()).select(
        "dump_id", "line_no", *[c for c, _ in DUMP_COLUMNS], F.col("exported_at").alias("inserted_at"), *extra)
    bad = parsed.where(F.col("reason").isNotNull()).select("dump_id", "line_no", "line", "reason", *extra)
    return good, bad


def _ledger(spark: SparkSession, output_dir: str) -> DataFrame:
    """Loaded exports, each with the batch that loaded it."""
    return _stored(spark, f"{output_dir}/loaded", "dump_id bigint, batch bigint")


def _stored(spark: SparkSession, location: str, schema: str) -> DataFrame:
    """The table at ``location``; no rows if it does not exist."""
    if not session.path_exists(spark, location):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(location)


def ingest_dumps(spark: SparkSession, lines: DataFrame, output_dir: str) -> DataFrame:
    """Append the exports not loaded before to the ingested feed log.

    Only new exports are parsed; one whose header has not arrived waits for it.  Valid rows go to ``<output_dir>/feed_log`` and failing
    lines, with their raw text and reason, to ``<output_dir>/quarantine``; both are
    partitioned by the export's UTC date and by batch, the number of exports loaded
    before.  At last the new exports are recorded with their batch in
    ``<output_dir>/loaded``.  Rows count as stored only if the record names their export and
    batch, so a load stopped at any point and run again leaves each export in the
    tables exactly once.  Returns all stored rows.
    """
    ledger = _ledger(spark, output_dir)
    batch = ledger.count()
    new = lines.where("line_no = 1").select("dump_id").distinct().join(ledger, "dump_id", "left_anti").persist()
    # Kept for both writes: each would otherwise parse the lines, and check them in its filter.
    parsed = (parse_lines(lines.join(new, "dump_id", "left_semi"))
              .withColumn("export_date", dates.utc_date("exported_at"))
              .withColumn("batch", F.lit(batch).cast("long"))).persist()
    try:
        if not new.isEmpty():
            for name, rows in zip(("feed_log", "quarantine"), by_outcome(parsed, "export_date", "batch")):
                (sinks.clustered_for_write(rows, "export_date")
                 .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
                 .partitionBy("export_date", "batch").parquet(f"{output_dir}/{name}"))
            (new.select("dump_id", F.lit(batch).cast("long").alias("batch"))
             .write.mode("append").parquet(f"{output_dir}/loaded"))
    finally:
        parsed.unpersist()
        new.unpersist()
    loaded = _ledger(spark, output_dir)
    return stored_dump_rows(spark, output_dir, loaded)


def stored_dump_rows(spark: SparkSession, output_dir: str,
                     loaded: DataFrame | None = None) -> DataFrame:
    """The ingested rows and quarantined lines in the parsed-line layout.

    ``loaded`` (dump_id, batch) limits them to recorded exports.
    """
    typed = ", ".join(f"{c} {k}" for c, k in DUMP_COLUMNS)
    good = _stored(spark, f"{output_dir}/feed_log", f"dump_id bigint, line_no int, {typed}, batch bigint")
    bad = _stored(spark, f"{output_dir}/quarantine", "dump_id bigint, line_no int, reason string, batch bigint")
    rows = good.unionByName(bad, allowMissingColumns=True)
    if loaded is not None:
        rows = rows.join(loaded, ["dump_id", "batch"], "left_semi")
    return rows.select(*PARSED_COLUMNS)


def feed_dump_ingest(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Load the feed exports of ``data_dir`` and return every parsed line."""
    output_dir = output_dir or session.default_output_dir(spark, "feed_dump_ingest", data_dir)
    return ingest_dumps(spark, tables.scan_dump_lines(spark, data_dir), output_dir)
