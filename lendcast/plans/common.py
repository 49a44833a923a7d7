"""Shared inputs of the jobs: the typed feed as checkout events."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lendcast.functions.parse import time_text_range

from lendcast.operators.checkouts import shape_events
from lendcast.sources.feed import checkout_feed, feed_updates, read_table

# First day of the library's history and the first day after it.
HISTORY_START = "2005-04-13"
HISTORY_END = "2019-04-01"
# The model's default training cohort (first checkout strictly inside).
COHORT_START = "2005-04-12"
COHORT_END = "2005-06-02"
# The wider cohort used to fit and compare regressors.
FIT_END = "2006-04-12"


def events(spark: SparkSession, data_dir: str, keep: tuple[str, ...] = (),
           start: str | None = None, end: str | None = None) -> DataFrame:
    """The main feed as checkout-table rows, with table order.

    ``start`` and ``end`` keep records with a readable time in ``[start, end)``;
    the bounds also reach the Parquet scan as a filter on the raw time text.
    """
    raw = checkout_feed(spark, data_dir)
    if start is None and end is None:
        return shape_events(raw, keep)
    ev = shape_events(raw.where(time_text_range("checkoutdatetime", start, end)), keep)
    ts = F.col("event_datetime")
    if start is not None:
        ev = ev.where(ts >= F.lit(start).cast("timestamp_ntz"))
    if end is not None:
        ev = ev.where(ts < F.lit(end).cast("timestamp_ntz"))
    return ev


def update_events(spark: SparkSession, data_dir: str, keep: tuple[str, ...] = ()) -> DataFrame:
    """The later delivery as checkout-table rows, ordered after the main feed."""
    return shape_events(feed_updates(spark, data_dir), keep)


def all_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Both deliveries, main feed first."""
    return events(spark, data_dir).unionByName(update_events(spark, data_dir))


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """A named table of the data folder."""
    return read_table(spark, data_dir, name)
