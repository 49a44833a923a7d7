"""Jobs that type the feed and build the checkouts and catalog tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lendcast.functions.parse import bibnum, code
from lendcast.functions.text import headings
from lendcast.ml.title_groups import grouped
from lendcast.operators.catalog import (
    CATALOG_KEY, LABEL, catalog, catalog_by_title as title_catalog, cohort, distinct_checkouts,
    finished_by, with_label,
)
from lendcast.operators.checkouts import (
    EVENT_COLUMNS, loaded_checkouts, readable, shape_events, typed_records,
)
from lendcast.plans import sql_definitions as R
from lendcast.plans.common import COHORT_START, FIT_END, HISTORY_END, events
from lendcast.session import new_work_dir
from lendcast.sources.feed import RAW_COLUMNS, checkout_feed
from lendcast.sources.tables import exists, materialize

CATALOG_COLUMNS = [*CATALOG_KEY, "first_checkout", LABEL]


def loaded_catalog(spark: SparkSession, data_dir: str, months: int | None = 6,
                   distinct_times: bool = True) -> DataFrame:
    """The catalog over the loaded checkouts of the main feed."""
    return catalog(events(spark, data_dir), months=months, distinct_times=distinct_times, dedup=True, rules=True)


def build_catalog_table(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Materialise the title catalog with its six-month label (created only if absent)."""
    path = out_dir or new_work_dir(spark, "catalog")
    if exists(spark, path):
        return spark.read.parquet(path)
    return materialize(loaded_catalog(spark, data_dir).select(*CATALOG_COLUMNS), path, mode="ignore")


CATALOG_TABLE_SQL = R.LOADED_CATALOG + f"\nSELECT {R.KEY}, first_checkout, first_6mo_checkouts FROM cat"


def build_checkouts_table(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Materialise the narrow checkouts table: id, time, title number and call number."""
    path = out_dir or new_work_dir(spark, "checkouts")
    narrow = loaded_checkouts(events(spark, data_dir)).select(
        "event_id", "event_datetime", "item_bibnum", "item_callnum")
    return materialize(narrow, path, mode="ignore")


CHECKOUTS_TABLE_SQL = R.LOADED + "\nSELECT event_id, event_datetime, item_bibnum, item_callnum FROM loaded"


def catalog_by_title(spark: SparkSession, data_dir: str) -> DataFrame:
    """One catalog row per title number, attributes from its earliest record."""
    return title_catalog(readable(events(spark, data_dir)))


CATALOG_BY_TITLE_SQL = "WITH " + R.events_cte() + """,
r AS (SELECT * FROM ev WHERE event_datetime IS NOT NULL AND item_bibnum IS NOT NULL),
f AS (
  SELECT item_bibnum, arg_min(struct_pack(item_type, item_collection, item_title, item_subjects),
         struct_pack(event_datetime, a := event_id IS NULL, event_id,
                     b := item_type IS NULL, item_type, c := item_collection IS NULL, item_collection,
                     d := item_title IS NULL, item_title, e := item_subjects IS NULL, item_subjects)) AS a,
         min(event_datetime) AS first_checkout
  FROM r GROUP BY item_bibnum
),
d AS (SELECT DISTINCT item_bibnum, event_datetime FROM r)
SELECT f.item_bibnum, f.first_checkout, a.item_type, a.item_collection, a.item_title, a.item_subjects,
       CAST(count(*) FILTER (WHERE d.event_datetime < f.first_checkout + INTERVAL 6 MONTH) AS BIGINT) AS first_6mo_checkouts
FROM f JOIN d USING (item_bibnum) GROUP BY ALL
"""


def lifetime_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """The catalog as originally written: all-time count of distinct checkout times per key."""
    return catalog(events(spark, data_dir), months=None, label="lifetime_checkouts")


LIFETIME_CATALOG_SQL = "WITH " + R.events_cte() + f"""
SELECT {R.KEY}, min(event_datetime) AS first_checkout,
       CAST(CASE WHEN item_bibnum IS NULL THEN 0 ELSE count(DISTINCT event_datetime) END AS BIGINT) AS lifetime_checkouts
FROM ev WHERE event_datetime IS NOT NULL GROUP BY {R.KEY}
"""


def catalog_event_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The six-month catalog counting every record, so simultaneous copies all count."""
    return catalog(events(spark, data_dir), distinct_times=False, dedup=True, keep_null_ids=True)


CATALOG_EVENT_COUNTS_SQL = "WITH " + R.events_cte() + ",\n" + \
    R.latest_cte("ev", "lat", "event_datetime IS NOT NULL") + f""",
recs AS (SELECT * FROM lat UNION ALL SELECT * FROM ev WHERE event_id IS NULL AND event_datetime IS NOT NULL),
w AS (SELECT *, min(event_datetime) OVER (PARTITION BY {R.KEY}) AS first_checkout FROM recs)
SELECT {R.KEY}, first_checkout,
       CAST(CASE WHEN item_bibnum IS NULL THEN 0
            ELSE count(*) FILTER (WHERE event_datetime < first_checkout + INTERVAL 6 MONTH) END AS BIGINT) AS first_6mo_checkouts
FROM w GROUP BY {R.KEY}, first_checkout
"""


def distinct_checkout_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per title key and distinct checkout time."""
    return distinct_checkouts(events(spark, data_dir))


DISTINCT_CHECKOUT_TIMES_SQL = "WITH " + R.events_cte() + \
    f"\nSELECT DISTINCT {R.KEY}, event_datetime FROM ev WHERE event_datetime IS NOT NULL"


def typed_feed_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every raw record, read with the all-text schema and typed; nothing dropped."""
    return typed_records(checkout_feed(spark, data_dir)).select(*RAW_COLUMNS)


TYPED_FEED_RECORDS_SQL = f"""
SELECT id, {R.typed_digits('checkoutyear')} AS checkoutyear, {R.typed_digits('bibnumber')} AS bibnumber,
       itembarcode, itemtype, collection, callnumber, itemtitle, subjects,
       {R.typed_time('checkoutdatetime')} AS checkoutdatetime
FROM checkout_feed
"""


def shaped_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every raw record shaped into the checkout table's columns, nulls kept."""
    return shape_events(checkout_feed(spark, data_dir)).select(*EVENT_COLUMNS)


SHAPED_EVENTS_SQL = "WITH " + R.events_cte() + \
    "\nSELECT event_id, event_datetime, item_bibnum, item_title, item_callnum, item_type, item_collection, item_subjects FROM ev"


def model_cohort(spark: SparkSession, data_dir: str, start: str = COHORT_START, end: str = FIT_END) -> DataFrame:
    """Titles first checked out strictly between ``start`` and ``end``, with their label."""
    cat = cohort(loaded_catalog(spark, data_dir), start, end)
    return with_label(cat).select(*CATALOG_KEY, "first_checkout", "label")


MODEL_COHORT_SQL = R.LOADED_CATALOG + f"""
SELECT {R.KEY}, first_checkout, CAST(first_6mo_checkouts AS DOUBLE) AS label FROM cat
WHERE first_checkout > TIMESTAMP '2005-04-12 00:00:00' AND first_checkout < TIMESTAMP '2006-04-12 00:00:00'
"""


def feature_matrix_as_of(spark: SparkSession, data_dir: str, as_of: str = HISTORY_END + " 00:00:00") -> DataFrame:
    """Labelled training rows known at ``as_of``: titles whose six-month window had closed."""
    known = events(spark, data_dir, end=as_of)
    cat = finished_by(catalog(known, label="label", dedup=True, rules=True), as_of)
    return cat.select(*CATALOG_KEY, "first_checkout", "label")


FEATURE_MATRIX_AS_OF_SQL = "WITH " + R.events_cte() + ",\n" + \
    R.latest_cte("ev", "lat", "event_datetime IS NOT NULL AND event_datetime < TIMESTAMP '2019-04-01 00:00:00'") + \
    ",\nloaded AS (SELECT * FROM lat WHERE " + R.VALID + "),\n" + R.catalog_cte("loaded", label="label") + f"""
SELECT {R.KEY}, first_checkout, label FROM cat
WHERE first_checkout + INTERVAL 6 MONTH <= TIMESTAMP '2019-04-01 00:00:00'
"""


def cohort_label_summary(spark: SparkSession, data_dir: str, as_of: str = HISTORY_END) -> DataFrame:
    """Per month of first checkout: new titles and the mean, spread and maximum of their label."""
    cat = finished_by(catalog(events(spark, data_dir), dedup=True), as_of)
    return (
        cat.groupBy(F.trunc(F.to_date("first_checkout"), "month").alias("month_start"))
        .agg(
            F.count(F.lit(1)).alias("n_titles"),
            F.avg(LABEL).alias("mean_label"),
            F.stddev_pop(LABEL).alias("stddev_label"),
            F.max(LABEL).alias("max_label"),
        )
    )


COHORT_LABEL_SUMMARY_SQL = "WITH " + R.events_cte() + ",\n" + \
    R.latest_cte("ev", "lat", "event_datetime IS NOT NULL") + ",\n" + R.catalog_cte("lat") + """
SELECT CAST(date_trunc('month', first_checkout) AS DATE) AS month_start, count(*) AS n_titles,
       avg(first_6mo_checkouts) AS mean_label, stddev_pop(first_6mo_checkouts) AS stddev_label,
       max(first_6mo_checkouts) AS max_label
FROM cat WHERE first_checkout + INTERVAL 6 MONTH <= TIMESTAMP '2019-04-01 00:00:00' GROUP BY 1
"""


def label_summary_by_category(spark: SparkSession, data_dir: str, start: str = COHORT_START,
                              end: str = "2018-10-01") -> DataFrame:
    """Mean six-month label per item type and collection: the baseline a model must beat."""
    cat = cohort(loaded_catalog(spark, data_dir), start, end)
    return cat.groupBy("item_type", "item_collection").agg(
        F.count(F.lit(1)).alias("n_titles"),
        F.avg(LABEL).alias("mean_label"),
        F.stddev_pop(LABEL).alias("stddev_label"),
    )


LABEL_SUMMARY_BY_CATEGORY_SQL = R.LOADED_CATALOG + """
SELECT item_type, item_collection, count(*) AS n_titles, avg(first_6mo_checkouts) AS mean_label,
       stddev_pop(first_6mo_checkouts) AS stddev_label
FROM cat WHERE first_checkout > TIMESTAMP '2005-04-12' AND first_checkout < TIMESTAMP '2018-10-01'
GROUP BY ALL
"""


def subject_categories(spark: SparkSession, data_dir: str, categories: int = 20) -> DataFrame:
    """Break the catalog down into categories of titles alike in media type and subject matter.

    A title's traits are all its types and subject headings over all records. Titles without
    any are left out. The numbers of the categories carry no meaning.
    """
    seen = checkout_feed(spark, data_dir).select(bibnum("bibnumber").alias("item_bibnum"), "itemtype", "subjects") \
        .where("item_bibnum is not null").distinct()
    types = F.array_compact(F.array(F.concat(F.lit("type "), code("itemtype"))))
    subjects = F.transform(F.coalesce(headings(F.col("subjects")), F.array()), lambda h: F.concat(F.lit("subject "), h))
    traits = seen.select("item_bibnum", F.explode(F.concat(types, subjects)).alias("trait")).distinct()
    return grouped(traits.groupBy("item_bibnum").agg(F.collect_list("trait").alias("traits")), categories)
