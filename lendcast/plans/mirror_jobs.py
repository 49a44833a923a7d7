"""Jobs that keep and audit the day mirror of the feed."""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lendcast.operators import coverage as cov
from lendcast.operators.checkouts import LOAD_COLUMNS, shape_events, typed_records
from lendcast.operators.mirror import backfill, current_index, load_since, refetch_day
from lendcast.operators.reports import day_spine
from lendcast.plans import sql_definitions as R
from lendcast.plans.common import HISTORY_END, HISTORY_START, events, table
from lendcast.session import new_work_dir
from lendcast.sources.days import DAY, read_days, with_day, write_days
from lendcast.sources.feed import checkout_feed
from lendcast.sources.tables import publish_version
from lendcast.sources.tsv import read_tsv, write_tsv

# A day used when a job is asked about a single day without naming one.
SAMPLE_DAY = "2019-03-15"

_SPINE = ("spine AS (SELECT CAST(d AS DATE) AS event_date FROM "
          "generate_series(DATE '2005-04-13', DATE '2019-03-31', INTERVAL 1 DAY) t(d))")
_MARKED = "marked AS (SELECT event_date FROM mirror_index WHERE mirrored)"


def _index(spark: SparkSession, data_dir: str) -> DataFrame:
    return table(spark, data_dir, "mirror_index")


def day_coverage(spark: SparkSession, data_dir: str, as_of: str = HISTORY_END) -> DataFrame:
    """Every day of history flagged mirrored or not, including days the index never listed."""
    return cov.coverage(day_spine(spark, HISTORY_START, as_of), _index(spark, data_dir))


DAY_COVERAGE_SQL = f"WITH {_SPINE}, {_MARKED}\n" + \
    "SELECT event_date, marked.event_date IS NOT NULL AS mirrored FROM spine LEFT JOIN marked USING (event_date)"


def missing_days(spark: SparkSession, data_dir: str, as_of: str = HISTORY_END, limit: int | None = None) -> DataFrame:
    """The oldest unmirrored days: the next mirror run's work queue."""
    return cov.missing_days(day_spine(spark, HISTORY_START, as_of), _index(spark, data_dir), limit)


MISSING_DAYS_SQL = f"WITH {_SPINE}, {_MARKED}\n" + \
    "SELECT event_date, row_number() OVER (ORDER BY event_date) AS queue_position FROM spine " \
    "WHERE event_date NOT IN (SELECT event_date FROM marked)"


def mirror_status(spark: SparkSession, data_dir: str, as_of: str = HISTORY_END) -> DataFrame:
    """How complete the mirror is: share mirrored, gaps, last mirrored day, up to date."""
    return cov.coverage_summary(day_coverage(spark, data_dir, as_of))


MIRROR_STATUS_SQL = f"WITH {_SPINE}, {_MARKED},\n" + \
    "c AS (SELECT event_date, marked.event_date IS NOT NULL AS m FROM spine LEFT JOIN marked USING (event_date))\n" + \
    "SELECT count(*) AS days, count(*) FILTER (WHERE m) AS mirrored_days, count(*) FILTER (WHERE NOT m) AS gaps, " \
    "100.0 * count(*) FILTER (WHERE m) / count(*) AS percent_complete, max(event_date) FILTER (WHERE m) AS last_mirrored, " \
    "count(*) FILTER (WHERE NOT m) = 0 AS up_to_date FROM c"


def _listing(spark: SparkSession, data_dir: str) -> DataFrame:
    return cov.parse_listing(table(spark, data_dir, "bucket_objects"))


def repair_mirror_index(spark: SparkSession, data_dir: str, as_of: str = HISTORY_END,
                        out_dir: str | None = None) -> DataFrame:
    """Rebuild the day index from the object listing and publish it as the new index."""
    spine = day_spine(spark, HISTORY_START, as_of)
    per_day = cov.objects_per_day(_listing(spark, data_dir))
    rebuilt = spine.join(per_day, DAY, "left").select(
        DAY, F.coalesce("n_objects", F.lit(0)).alias("n_objects"),
        F.coalesce("complete", F.lit(False)).alias("mirrored"),
    )
    return publish_version(rebuilt, out_dir or new_work_dir(spark, "mirror_index"))


_DAYKEYS = r"""keys AS (
  SELECT object_key, size_bytes,
         CAST(try_strptime(regexp_extract(object_key, '^([1-9][0-9]{0,3})/([1-9][0-9]?)/([1-9][0-9]?)/', 1) || '-' ||
                           regexp_extract(object_key, '^([1-9][0-9]{0,3})/([1-9][0-9]?)/([1-9][0-9]?)/', 2) || '-' ||
                           regexp_extract(object_key, '^([1-9][0-9]{0,3})/([1-9][0-9]?)/([1-9][0-9]?)/', 3), '%Y-%m-%d') AS DATE) AS d,
         regexp_replace(object_key, '^([1-9][0-9]{0,3})/([1-9][0-9]?)/([1-9][0-9]?)/', '') AS name
  FROM bucket_objects
),
daykeys AS (SELECT * FROM keys WHERE regexp_matches(object_key, '^([1-9][0-9]{0,3})/([1-9][0-9]?)/([1-9][0-9]?)/') AND d IS NOT NULL),
perday AS (
  SELECT d AS event_date, count(*) AS n_objects, sum(size_bytes) AS bytes,
         count(DISTINCT name) FILTER (WHERE name IN ('_metadata', '_common_metadata')
             OR regexp_full_match(name, 'part\.(0|[1-9]|1[0-9]|2[0-3])\.parquet')) = 26 AS complete
  FROM daykeys GROUP BY d
)"""

REPAIR_MIRROR_INDEX_SQL = f"WITH {_SPINE}, {_DAYKEYS}\n" + \
    "SELECT event_date, coalesce(n_objects, 0) AS n_objects, coalesce(complete, FALSE) AS mirrored " \
    "FROM spine LEFT JOIN perday USING (event_date)"


def storage_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Objects, bytes and complete days per month of the mirror's object listing."""
    return cov.storage_by_month(_listing(spark, data_dir))


STORAGE_BY_MONTH_SQL = f"WITH {_DAYKEYS}\n" + """
SELECT CAST(date_trunc('month', event_date) AS DATE) AS month_start, sum(n_objects) AS n_objects,
       sum(bytes) AS total_bytes, count(*) FILTER (WHERE complete) AS complete_days FROM perday GROUP BY 1
UNION ALL
SELECT NULL, count(*), sum(size_bytes), 0 FROM bucket_objects
WHERE object_key NOT IN (SELECT object_key FROM daykeys) HAVING count(*) > 0
"""


def audit_stored_days(spark: SparkSession, data_dir: str, as_of: str = HISTORY_END) -> DataFrame:
    """Per day: index flag, objects stored, completeness, feed records, and the first issue."""
    typed = with_day(typed_records(checkout_feed(spark, data_dir)), "checkoutdatetime")
    records = typed.where(F.col(DAY).isNotNull()).groupBy(DAY).agg(F.count(F.lit(1)).alias("n_records"))
    return cov.audit(day_spine(spark, HISTORY_START, as_of), _index(spark, data_dir),
                     cov.objects_per_day(_listing(spark, data_dir)), records)


AUDIT_STORED_DAYS_SQL = f"WITH {_SPINE}, {_MARKED}, {_DAYKEYS},\n" + """
recs AS (SELECT CAST(""" + R.typed_time("checkoutdatetime") + """ AS DATE) AS event_date, count(*) AS n FROM checkout_feed GROUP BY 1),
a AS (SELECT spine.event_date, marked.event_date IS NOT NULL AS flagged, coalesce(perday.n_objects, 0) AS n_objects,
             coalesce(perday.complete, FALSE) AS complete, coalesce(recs.n, 0) AS n_records
      FROM spine LEFT JOIN marked USING (event_date) LEFT JOIN perday USING (event_date) LEFT JOIN recs USING (event_date))
SELECT *, CASE WHEN flagged AND NOT complete THEN 'flag_without_files'
               WHEN complete AND NOT flagged THEN 'files_without_flag'
               WHEN NOT complete AND n_records > 0 THEN 'records_not_stored' END AS issue FROM a
"""


def mirror_gap_days(spark: SparkSession, data_dir: str, as_of: str = HISTORY_END, limit: int | None = None,
                    out_dir: str | None = None) -> DataFrame:
    """Store every unmirrored day before ``as_of`` from the feed, then mark those days mirrored."""
    work = out_dir or new_work_dir(spark, "mirror")
    index_root = f"{work}/index"
    index = current_index(spark, index_root, seed=_index(spark, data_dir))
    return backfill(spark, checkout_feed(spark, data_dir), index, day_spine(spark, HISTORY_START, as_of),
                    f"{work}/days", index_root, f"{work}/runs/{uuid.uuid4().hex}", limit)


MIRROR_GAP_DAYS_SQL = f"WITH {_SPINE}, {_MARKED},\n" + """
recs AS (SELECT CAST(""" + R.typed_time("checkoutdatetime") + """ AS DATE) AS event_date, count(*) AS n FROM checkout_feed GROUP BY 1)
SELECT event_date, coalesce(n, 0) AS n_rows FROM spine LEFT JOIN recs USING (event_date)
WHERE event_date NOT IN (SELECT event_date FROM marked)
"""


def mirror_one_day(spark: SparkSession, data_dir: str, day: str = SAMPLE_DAY, out_dir: str | None = None) -> DataFrame:
    """Fetch one day from the feed again, overwrite only its folder, and mark it mirrored."""
    work = out_dir or new_work_dir(spark, "mirror")
    index_root = f"{work}/index"
    index = current_index(spark, index_root, seed=_index(spark, data_dir))
    return refetch_day(spark, checkout_feed(spark, data_dir), index, day, f"{work}/days", index_root)


_TYPED_RAW = f"""SELECT id, {R.typed_digits('checkoutyear')} AS checkoutyear, {R.typed_digits('bibnumber')} AS bibnumber,
       itembarcode, itemtype, collection, callnumber, itemtitle, subjects,
       {R.typed_time('checkoutdatetime')} AS checkoutdatetime FROM checkout_feed"""

MIRROR_ONE_DAY_SQL = f"SELECT * FROM ({_TYPED_RAW}) WHERE CAST(checkoutdatetime AS DATE) = DATE '{SAMPLE_DAY}'"


def load_mirror_since(spark: SparkSession, data_dir: str, since: str = HISTORY_START,
                      out_dir: str | None = None) -> DataFrame:
    """Load mirrored days on or after ``since`` into the typed checkout table, quarantining rejects."""
    work = out_dir or new_work_dir(spark, "load")
    typed = with_day(typed_records(checkout_feed(spark, data_dir)), "checkoutdatetime")
    return load_since(typed, _index(spark, data_dir), since, f"{work}/checkouts", f"{work}/quarantine")


LOAD_MIRROR_SINCE_SQL = "WITH " + R.events_cte() + f""",
{_MARKED},
taken AS (SELECT * FROM ev WHERE CAST(event_datetime AS DATE) >= DATE '2005-04-13'
          AND CAST(event_datetime AS DATE) IN (SELECT event_date FROM marked)),
""" + R.latest_cte("taken", "lat") + f"""
SELECT event_id, event_datetime, item_bibnum, item_title, item_callnum, item_type, item_collection, item_subjects
FROM lat WHERE {R.VALID}
"""


def events_in_day_range(spark: SparkSession, data_dir: str, start: str = HISTORY_START,
                        end: str = "2019-03-31", out_dir: str | None = None) -> DataFrame:
    """Stored records of the days from ``start`` to ``end``; only those days' folders are read."""
    store = out_dir or new_work_dir(spark, "days")
    typed = with_day(typed_records(checkout_feed(spark, data_dir)), "checkoutdatetime")
    write_days(typed.where(F.col(DAY).isNotNull()), store, replace_present_only=False)
    return read_days(spark, store, start, end).select(
        DAY, "id", "bibnumber", "itemtype", "collection", "callnumber", "itemtitle", "subjects",
        F.col("checkoutdatetime").alias("event_datetime"))


EVENTS_IN_DAY_RANGE_SQL = f"""SELECT CAST(checkoutdatetime AS DATE) AS event_date, id, bibnumber, itemtype, collection,
       callnumber, itemtitle, subjects, checkoutdatetime AS event_datetime FROM ({_TYPED_RAW})
WHERE CAST(checkoutdatetime AS DATE) BETWEEN DATE '2005-04-13' AND DATE '2019-03-31'"""


def day_slice(spark: SparkSession, data_dir: str, day: str = SAMPLE_DAY) -> DataFrame:
    """Records of one calendar day: midnight up to, not including, the next midnight."""
    next_day = (dt.date.fromisoformat(day) + dt.timedelta(days=1)).isoformat()
    return events(spark, data_dir, start=day, end=next_day).select(
        F.col("event_id").alias("id"), F.col("item_bibnum").alias("bibnumber"), "event_datetime")


DAY_SLICE_SQL = f"""SELECT id, bibnumber, checkoutdatetime AS event_datetime FROM ({_TYPED_RAW})
WHERE checkoutdatetime >= TIMESTAMP '{SAMPLE_DAY} 00:00:00' AND checkoutdatetime < TIMESTAMP '{SAMPLE_DAY} 00:00:00' + INTERVAL 1 DAY"""


def tsv_round_trip(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write every record's loading columns as tab-separated text and read them back."""
    path = out_dir or new_work_dir(spark, "tsv")
    rows = shape_events(checkout_feed(spark, data_dir)).select(*LOAD_COLUMNS)
    write_tsv(rows, path)
    return read_tsv(spark, path, rows.schema)


TSV_ROUND_TRIP_SQL = "WITH " + R.events_cte() + """
SELECT nullif(event_id, 'None') AS event_id, item_bibnum, nullif(item_type, 'None') AS item_type,
       nullif(item_collection, 'None') AS item_collection, nullif(item_callnum, 'None') AS item_callnum,
       nullif(item_title, 'None') AS item_title, nullif(item_subjects, 'None') AS item_subjects, event_datetime
FROM ev
"""
