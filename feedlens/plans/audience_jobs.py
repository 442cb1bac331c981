"""Audience jobs over a data directory: acquisition, retention, lifecycle, overlap."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedlens import session
from feedlens.functions import dates
from feedlens.operators import activity_bitmaps, adoption, audience, user_sketches
from feedlens.sources import sinks, tables


def user_first_seen(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each feed user's first active date and acquisition source."""
    return audience.user_first_seen(tables.scan_feed(spark, data_dir))


def cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Retention curves of every (first date, source) cohort."""
    return audience.cohort_retention(tables.scan_feed(spark, data_dir))


def campaign_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ad and organic users of the campaign day against all users of a baseline day."""
    return audience.campaign_retention(tables.scan_feed(spark, data_dir))


def retention_by_campaign(spark: SparkSession, data_dir: str) -> DataFrame:
    """Next-day and seventh-day retention of users acquired during each campaign."""
    return audience.retention_by_campaign(tables.scan_feed(spark, data_dir),
                                          tables.scan_campaigns(spark, data_dir))


def campaign_retention_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Retention curve (days 0 to 28) of every campaign's cohort by source."""
    return audience.campaign_retention_by_day(tables.scan_feed(spark, data_dir),
                                              tables.scan_campaigns(spark, data_dir))


def weekly_lifecycle(spark: SparkSession, data_dir: str) -> DataFrame:
    """New, returning and gone users for every week since launch."""
    return activity_bitmaps.weekly_lifecycle(tables.scan_feed(spark, data_dir))


def service_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily users of the feed only, the messenger only, or both."""
    return audience.service_overlap(tables.scan_feed(spark, data_dir),
                                    tables.scan_messages(spark, data_dir), "day")


def service_overlap_weekly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weekly users of the feed only, the messenger only, or both."""
    return audience.service_overlap(tables.scan_feed(spark, data_dir),
                                    tables.scan_messages(spark, data_dir), "week")


def messenger_adoption_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weekly feed retention of users with and without a message in their first week."""
    return adoption.messenger_adoption_retention(tables.scan_feed(spark, data_dir), tables.scan_messages(spark, data_dir))


def audience_date_ranges(spark: SparkSession, data_dir: str, first: dt.date = dt.date(2025, 12, 1),
                         last: dt.date = dt.date(2026, 2, 28)) -> DataFrame:
    """Distinct users of the feed, the messenger and both for every date range of a period."""
    return activity_bitmaps.audience_date_ranges(tables.scan_feed(spark, data_dir), tables.scan_messages(spark, data_dir),
                                                 first, last)


def store_user_sketches(spark: SparkSession, data_dir: str, location: str, first: dt.date | None = None,
                        last: dt.date | None = None) -> DataFrame:
    """Store the daily user sketches of ``[first, last]`` (default: all dates), replacing those of the same dates."""
    feed, messages = (log.where(dates.between_dates("time", first, last))
                      for log in (tables.scan_feed(spark, data_dir), tables.scan_messages(spark, data_dir)))
    rows = user_sketches.daily_user_sketches(feed, messages)
    sinks.replace_partitions(rows, location, "event_date", compact=True)
    return spark.read.schema(rows.schema).parquet(location)


def approx_period_users(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Users of the feed, the messenger and both for every week and month, from stored daily sketches.

    The logs are read once, to store the sketches; both period lengths are then answered from them.
    """
    location = output_dir or session.default_output_dir(spark, "daily_user_sketches", data_dir)
    sketches = store_user_sketches(spark, data_dir, location)
    grains = [user_sketches.period_users(sketches, F.trunc("event_date", grain)).select(F.lit(grain).alias("grain"), "*")
              for grain in ("week", "month")]
    return grains[0].unionByName(grains[1])
