"""Circulation reports over the checkouts of the main feed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lendcast.operators import reports
from lendcast.operators.checkouts import checkouts
from lendcast.plans import sql_definitions as R
from lendcast.plans.common import HISTORY_END, HISTORY_START, events

_CHECKOUTS = "WITH " + R.events_cte() + ",\n" + R.latest_cte("ev", "co", "event_datetime IS NOT NULL")
_TITLED = "WITH " + R.events_cte() + ",\n" + \
    R.latest_cte("ev", "co", "event_datetime IS NOT NULL AND item_bibnum IS NOT NULL")


def daily_checkout_counts(spark: SparkSession, data_dir: str, start: str = HISTORY_START,
                          end: str = HISTORY_END) -> DataFrame:
    """Checkouts and distinct titles for every day of history, zero days included."""
    spine = reports.day_spine(spark, start, end)
    return reports.daily_counts(checkouts(events(spark, data_dir)), spine)


DAILY_CHECKOUT_COUNTS_SQL = _CHECKOUTS + """,
spine AS (SELECT CAST(d AS DATE) AS event_date FROM generate_series(DATE '2005-04-13', DATE '2019-03-31', INTERVAL 1 DAY) t(d)),
per AS (SELECT CAST(event_datetime AS DATE) AS event_date, count(*) AS n, count(DISTINCT item_bibnum) AS t FROM co GROUP BY 1)
SELECT spine.event_date, coalesce(n, 0) AS n_checkouts, coalesce(t, 0) AS n_titles FROM spine LEFT JOIN per USING (event_date)
"""


def monthly_checkouts_by_type_collection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly checkouts by type and collection with type, month and grand subtotals."""
    return reports.monthly_rollup(checkouts(events(spark, data_dir)))


MONTHLY_CHECKOUTS_BY_TYPE_COLLECTION_SQL = _CHECKOUTS + """,
x AS (SELECT CAST(date_trunc('month', event_datetime) AS DATE) AS m, lower(trim(item_type)) AS t,
             lower(trim(item_collection)) AS c FROM co)
SELECT CASE grouping(m, t, c) WHEN 0 THEN 'detail' WHEN 1 THEN 'type' WHEN 3 THEN 'month' ELSE 'all' END AS grouping_level,
       m AS month_start, t AS item_type, c AS item_collection, count(*) AS n_checkouts
FROM x GROUP BY ROLLUP (m, t, c)
"""


def top_titles_per_month(spark: SparkSession, data_dir: str, top: int = 10) -> DataFrame:
    """The most borrowed titles of each month."""
    return reports.top_titles_per_month(checkouts(events(spark, data_dir), require_bibnum=True), top)


TOP_TITLES_PER_MONTH_SQL = _TITLED + """,
c AS (SELECT CAST(date_trunc('month', event_datetime) AS DATE) AS month_start, item_bibnum, count(*) AS n_checkouts FROM co GROUP BY 1, 2),
r AS (SELECT *, CAST(row_number() OVER (PARTITION BY month_start ORDER BY n_checkouts DESC, item_bibnum) AS INTEGER) AS month_rank FROM c)
SELECT month_start, month_rank, item_bibnum, n_checkouts FROM r WHERE month_rank <= 10
"""


def demand_curve_by_type(spark: SparkSession, data_dir: str, released_from: str = "2005-10-13") -> DataFrame:
    """Checkouts by months since first checkout, per item type, for titles new since ``released_from``."""
    return reports.demand_curve(checkouts(events(spark, data_dir), require_bibnum=True), released_from)


DEMAND_CURVE_BY_TYPE_SQL = _TITLED + """,
f AS (SELECT item_bibnum, arg_min(struct_pack(t := lower(trim(item_type))), struct_pack(event_datetime, event_id)).t AS item_type,
             min(event_datetime) AS f FROM co GROUP BY item_bibnum HAVING min(event_datetime) >= TIMESTAMP '2005-10-13'),
t AS (SELECT item_type, count(*) AS n_titles FROM f GROUP BY item_type),
j AS (SELECT f.item_type, co.event_datetime AS ts, f.f,
             (year(co.event_datetime) - year(f.f)) * 12 + month(co.event_datetime) - month(f.f) AS est
      FROM co JOIN f USING (item_bibnum)),
o AS (SELECT item_type, CAST(CASE WHEN f + to_months(est) > ts THEN est - 1 ELSE est END AS INTEGER) AS month_offset FROM j)
SELECT o.item_type, month_offset, t.n_titles, count(*) AS n_checkouts
FROM o JOIN t ON o.item_type IS NOT DISTINCT FROM t.item_type WHERE month_offset < 24 GROUP BY ALL
"""


def subject_heading_checkouts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Checkouts and titles per subject heading."""
    return reports.subject_headings(checkouts(events(spark, data_dir)))


SUBJECT_HEADING_CHECKOUTS_SQL = _CHECKOUTS + """,
h AS (SELECT DISTINCT event_id, item_bibnum, trim(unnest(string_split(item_subjects, ', '))) AS heading
      FROM co WHERE item_subjects IS NOT NULL)
SELECT heading, count(*) AS n_checkouts, count(DISTINCT item_bibnum) AS n_titles FROM h WHERE heading <> '' GROUP BY heading
"""


def hourly_weekday_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Checkouts by weekday and hour, with shares."""
    return reports.hourly_weekday(checkouts(events(spark, data_dir)))


HOURLY_WEEKDAY_PROFILE_SQL = _CHECKOUTS + """,
c AS (SELECT CAST(isodow(event_datetime) AS INTEGER) AS weekday, CAST(hour(event_datetime) AS INTEGER) AS hour_of_day,
             count(*) AS n_checkouts FROM co GROUP BY 1, 2)
SELECT *, n_checkouts / sum(n_checkouts) OVER () AS share_of_all FROM c
"""


def copies_in_circulation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per title: checkouts, physical copies and checkouts per copy."""
    ev = events(spark, data_dir, keep=("itembarcode",))
    return reports.copies(checkouts(ev, require_bibnum=True))


COPIES_IN_CIRCULATION_SQL = _TITLED + """
SELECT item_bibnum, count(*) AS n_checkouts, count(DISTINCT itembarcode) AS n_copies,
       CASE WHEN count(DISTINCT itembarcode) > 0 THEN count(*) / count(DISTINCT itembarcode) END AS checkouts_per_copy,
       min(event_datetime) AS first_checkout, max(event_datetime) AS last_checkout
FROM co GROUP BY item_bibnum
"""


def dormant_titles(spark: SparkSession, data_dir: str, as_of: str = HISTORY_END) -> DataFrame:
    """Titles not borrowed for a year or more before ``as_of``."""
    ev = events(spark, data_dir, end=as_of)
    return reports.dormant(checkouts(ev, require_bibnum=True), as_of)


DORMANT_TITLES_SQL = "WITH " + R.events_cte() + ",\n" + R.latest_cte(
    "ev", "co", "event_datetime IS NOT NULL AND item_bibnum IS NOT NULL AND event_datetime < TIMESTAMP '2019-04-01'") + """
SELECT item_bibnum, max(event_datetime) AS last_checkout, count(*) AS n_checkouts,
       CAST(DATE '2019-04-01' - CAST(max(event_datetime) AS DATE) AS INTEGER) AS days_idle
FROM co GROUP BY item_bibnum HAVING max(event_datetime) < TIMESTAMP '2018-04-01'
"""


def call_number_class_checkouts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Checkouts and titles per shelf class of the call number."""
    return reports.call_classes(checkouts(events(spark, data_dir)))


CALL_NUMBER_CLASS_CHECKOUTS_SQL = _CHECKOUTS + """,
x AS (SELECT trim(item_callnum) AS c, item_bibnum FROM co),
y AS (SELECT CASE WHEN regexp_matches(c, '^[0-9]{3}') THEN substr(c, 1, 1) || '00'
                  WHEN regexp_matches(c, '^[A-Za-z]') THEN upper(regexp_extract(c, '^[A-Za-z]+')) END AS call_class, item_bibnum FROM x),
z AS (SELECT call_class, count(*) AS n_checkouts, count(DISTINCT item_bibnum) AS n_titles FROM y GROUP BY call_class)
SELECT *, n_checkouts / sum(n_checkouts) OVER () AS share_of_all FROM z
"""


def rolling_28_day_title_checkouts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per title and day: that day's checkouts and the trailing 28-day total."""
    return reports.rolling_title_days(checkouts(events(spark, data_dir), require_bibnum=True), 28)


ROLLING_28_DAY_TITLE_CHECKOUTS_SQL = _TITLED + """,
d AS (SELECT item_bibnum, CAST(event_datetime AS DATE) AS event_date, count(*) AS n_day FROM co GROUP BY 1, 2)
SELECT a.item_bibnum, a.event_date, a.n_day, sum(b.n_day) AS n_28d
FROM d a JOIN d b ON a.item_bibnum = b.item_bibnum AND b.event_date BETWEEN a.event_date - 27 AND a.event_date
GROUP BY ALL
"""


def title_attribute_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Title numbers whose checkouts disagree on their attributes."""
    return reports.attribute_conflicts(checkouts(events(spark, data_dir), require_bibnum=True))


TITLE_ATTRIBUTE_CONFLICTS_SQL = _TITLED + """
SELECT item_bibnum, count(DISTINCT (item_type, item_collection, item_title, item_subjects)) AS n_variants,
       count(DISTINCT item_type) + max(CASE WHEN item_type IS NULL THEN 1 ELSE 0 END) AS n_types,
       count(DISTINCT item_collection) + max(CASE WHEN item_collection IS NULL THEN 1 ELSE 0 END) AS n_collections,
       count(DISTINCT item_title) + max(CASE WHEN item_title IS NULL THEN 1 ELSE 0 END) AS n_titles,
       count(DISTINCT item_subjects) + max(CASE WHEN item_subjects IS NULL THEN 1 ELSE 0 END) AS n_subjects
FROM co GROUP BY item_bibnum HAVING count(DISTINCT (item_type, item_collection, item_title, item_subjects)) > 1
"""


def duplicate_titles_across_bibnums(spark: SparkSession, data_dir: str) -> DataFrame:
    """Title texts (ignoring case and spacing) shared by several title numbers."""
    return reports.shared_titles(events(spark, data_dir))


DUPLICATE_TITLES_ACROSS_BIBNUMS_SQL = "WITH " + R.events_cte() + """,
n AS (SELECT DISTINCT trim(regexp_replace(lower(nfc_normalize(item_title)), '\\s+', ' ', 'g')) AS t, item_bibnum
      FROM ev WHERE item_title IS NOT NULL AND item_bibnum IS NOT NULL)
SELECT t AS normalized_title, count(*) AS n_bibnums, min(item_bibnum) AS min_bibnum FROM n GROUP BY t HAVING count(*) >= 2
"""


def subject_demand_trend(spark: SparkSession, data_dir: str, as_of: str = HISTORY_END) -> DataFrame:
    """Six-month checkouts of new titles by subject heading and year, to see which subjects are rising."""
    rows = checkouts(events(spark, data_dir)).where("item_bibnum IS NOT NULL")
    return reports.subject_trend(rows, as_of)


SUBJECT_DEMAND_TREND_SQL = "WITH " + R.events_cte() + ",\n" + R.latest_cte("ev", "lat", "event_datetime IS NOT NULL") + """,
c AS (SELECT * FROM lat WHERE item_bibnum IS NOT NULL),
f AS (SELECT item_bibnum, min(event_datetime) AS first_checkout FROM c GROUP BY 1),
l AS (SELECT item_bibnum, first_checkout, count(DISTINCT event_datetime) AS label FROM c JOIN f USING (item_bibnum)
      WHERE event_datetime < first_checkout + INTERVAL 6 MONTH
        AND first_checkout + INTERVAL 6 MONTH <= TIMESTAMP '2019-04-01' GROUP BY ALL),
h AS (SELECT DISTINCT item_bibnum, trim(unnest(string_split(item_subjects, ', '))) AS heading FROM c),
y AS (SELECT heading, CAST(year(first_checkout) AS INT) AS first_year, count(*) AS n_titles, avg(label) AS mean_label
      FROM h JOIN l USING (item_bibnum) WHERE heading <> '' GROUP BY ALL)
SELECT y.heading, y.first_year, y.n_titles, y.mean_label, y.mean_label - b.mean_label AS change
FROM y LEFT JOIN y b ON b.heading = y.heading AND b.first_year = y.first_year - 1
"""


def collection_turnover(spark: SparkSession, data_dir: str) -> DataFrame:
    """Checkouts per copy and month of each collection, idle copies included, to guide shelf space."""
    day = F.to_date("event_datetime")
    rows = checkouts(events(spark, data_dir, keep=("itembarcode",))).where(
        (day >= F.lit(HISTORY_START).cast("date")) & (day < F.lit(HISTORY_END).cast("date")))
    return reports.turnover(rows, "2019-03-01")


COLLECTION_TURNOVER_SQL = "WITH " + R.events_cte() + ",\n" + R.latest_cte("ev", "lat", "event_datetime IS NOT NULL") + """,
c AS (SELECT lower(trim(item_collection)) AS item_collection, itembarcode, CAST(date_trunc('month', event_datetime) AS DATE) AS m
      FROM lat WHERE event_datetime >= TIMESTAMP '2005-04-13' AND event_datetime < TIMESTAMP '2019-04-01'),
s AS (SELECT item_collection, CAST(unnest(generate_series(min(m), DATE '2019-03-01', INTERVAL 1 MONTH)) AS DATE) AS month_start
      FROM c GROUP BY 1),
n AS (SELECT s.item_collection, month_start, count(*) FILTER (WHERE m = month_start) AS n_checkouts,
             count(DISTINCT itembarcode) AS n_copies
      FROM s JOIN c ON c.item_collection IS NOT DISTINCT FROM s.item_collection AND m <= month_start GROUP BY ALL)
SELECT *, n_checkouts / nullif(n_copies, 0) AS checkouts_per_copy FROM n
"""
