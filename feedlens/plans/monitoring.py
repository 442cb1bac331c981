"""Monitoring jobs over a data directory."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from feedlens.operators import anomalies
from feedlens.sources import tables


def activity_anomaly_alerts(spark: SparkSession, data_dir: str, first: dt.date = dt.date(2025, 12, 1),
                            last: dt.date = dt.date(2026, 2, 28)) -> DataFrame:
    """Slots of 15 minutes in which feed or messenger activity left its usual range for that time of day."""
    return anomalies.unusual_slots(anomalies.slot_activity(
        tables.scan_feed(spark, data_dir), tables.scan_messages(spark, data_dir), first, last))
