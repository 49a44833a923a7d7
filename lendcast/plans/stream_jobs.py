"""Streaming jobs over the feed and the release announcements.

Each job streams the table's files through to the end (available-now
trigger), with its checkpoint and tables in a fresh folder under the shared
folder, and returns the final state of its output table.
"""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession

from lendcast.ml.encoding import categories_of, vocabulary
from lendcast.plans import model_jobs
from lendcast.plans import sql_definitions as R
from lendcast.plans.common import COHORT_START, FIT_END
from lendcast.session import new_work_dir
from lendcast.sources.feed import table_path
from lendcast.streaming import feed_stream as fs


def stream_feed_to_days(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Ingest the feed as a stream into day folders, exactly once; rejects counted on a null day."""
    return fs.feed_to_days(spark, table_path(data_dir, "checkout_feed"), out_dir or new_work_dir(spark, "stream_days"))


def stream_dedupe_events(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """The checkout table kept current from the stream, one row per id."""
    table = fs.dedupe_events(spark, table_path(data_dir, "checkout_feed"), out_dir or new_work_dir(spark, "stream_dedupe"))
    return table.select("event_id", "event_datetime", "item_bibnum", "item_type", "item_collection",
                        "item_title", "item_subjects", "item_callnum")


def stream_daily_checkouts(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Checkouts and titles per day maintained from the stream."""
    return fs.daily_checkouts(spark, table_path(data_dir, "checkout_feed"), out_dir or new_work_dir(spark, "stream_daily"))


def stream_catalog_refresh(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """The six-month catalog maintained from the stream."""
    return fs.catalog_refresh(spark, table_path(data_dir, "checkout_feed"), out_dir or new_work_dir(spark, "stream_catalog"))


def stream_validate_feed(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Accepted and rejected record counts by reason over the stream."""
    return fs.validate_feed(spark, table_path(data_dir, "checkout_feed"), out_dir or new_work_dir(spark, "stream_validate"))


def stream_predict_releases(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Upcoming titles scored with the saved demand model as they are announced."""
    work = out_dir or new_work_dir(spark, "stream_predict")
    model_jobs.train_demand_model(spark, data_dir, out_dir=f"{work}/model")
    model = PipelineModel.load(f"{work}/model")
    return fs.predict_releases(spark, table_path(data_dir, "new_releases"), model, work)


def stream_online_training(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                           start: str = COHORT_START, end: str = FIT_END) -> DataFrame:
    """PA-I weights updated from each micro-batch's newly finished titles."""
    vocab = categories_of(vocabulary(model_jobs.training_rows(spark, data_dir, start, end)))
    return fs.online_training(spark, table_path(data_dir, "checkout_feed"), vocab, start,
                              out_dir or new_work_dir(spark, "stream_training"))


def stream_finished_titles(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Each title once, with its training label, when its first six months are over."""
    return fs.finished_titles(spark, table_path(data_dir, "checkout_feed"), out_dir or new_work_dir(spark, "stream_finished"))


# Plain-SQL statements of what each stream must end with: the batch result.
_LATEST = "WITH " + R.events_cte() + ",\n" + R.latest_cte("ev", "co", "event_datetime IS NOT NULL")

STREAM_FEED_TO_DAYS_SQL = ("SELECT CAST(" + R.typed_time("checkoutdatetime") + " AS DATE) AS event_date, "
                           "count(*) AS n_rows FROM checkout_feed GROUP BY 1")
STREAM_DEDUPE_EVENTS_SQL = _LATEST + """
SELECT event_id, event_datetime, item_bibnum, item_type, item_collection, item_title, item_subjects, item_callnum FROM co"""
STREAM_DAILY_CHECKOUTS_SQL = _LATEST + """
SELECT CAST(event_datetime AS DATE) AS event_date, count(*) AS n_checkouts, count(DISTINCT item_bibnum) AS n_titles
FROM co GROUP BY 1"""
STREAM_CATALOG_REFRESH_SQL = R.LOADED_CATALOG + f"\nSELECT {R.KEY}, first_checkout, first_6mo_checkouts FROM cat"
STREAM_VALIDATE_FEED_SQL = f"""SELECT coalesce(reason, 'ok') AS reason, count(*) AS n_records FROM (
  SELECT CASE WHEN id IS NULL THEN 'null_id'
              WHEN ({R.typed_time('checkoutdatetime')}) IS NULL THEN 'bad_time'
              WHEN ({R.typed_digits('bibnumber')}) IS NULL THEN 'bad_bibnum'
              WHEN length(itemtype) > 16 THEN 'type_too_long'
              WHEN length(collection) > 16 THEN 'collection_too_long'
              WHEN length(callnumber) > 64 THEN 'callnum_too_long' END AS reason
  FROM checkout_feed) GROUP BY 1"""

STREAM_FINISHED_TITLES_SQL = _LATEST + """,
t AS (SELECT item_bibnum, event_datetime, min(event_datetime) OVER (PARTITION BY item_bibnum) AS first_checkout
      FROM co WHERE item_bibnum IS NOT NULL)
SELECT item_bibnum, first_checkout, count(DISTINCT event_datetime) FILTER (WHERE event_datetime < first_checkout + INTERVAL 6 MONTH) AS label
FROM t WHERE first_checkout + INTERVAL 6 MONTH + INTERVAL 180 DAY <= (SELECT max(event_datetime) FROM ev)
GROUP BY item_bibnum, first_checkout
"""
