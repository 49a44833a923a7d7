"""Shared pieces of the plain-SQL definitions the jobs are tested against.

Each job module states, next to its code, a standalone SQL query (DuckDB
dialect, over the tables registered as views under their own names) that
computes the same result by brute force. These fragments type the feed the
same way the library does. Table order is the scan order of the view.
"""

TIME_RE = r"[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}\.[0-9]{3}"


def typed_time(col: str) -> str:
    """SQL reading an ISO time with milliseconds, null when invalid."""
    return (f"CASE WHEN regexp_full_match({col}, '{TIME_RE}') "
            f"THEN try_strptime({col}, '%Y-%m-%dT%H:%M:%S.%g') END")


def typed_digits(col: str) -> str:
    """SQL reading digits-only text (after trimming spaces) as bigint."""
    return (f"CASE WHEN regexp_full_match(trim({col}), '[0-9]+') "
            f"THEN TRY_CAST(trim({col}) AS BIGINT) END")


def events_cte(table: str = "checkout_feed", name: str = "ev", src: int = 0) -> str:
    """A CTE of shaped events with their table order ``rn`` (and delivery ``src``)."""
    return f"""{name} AS (
  SELECT id AS event_id,
         {typed_time('checkoutdatetime')} AS event_datetime,
         {typed_digits('bibnumber')} AS item_bibnum,
         itemtitle AS item_title, callnumber AS item_callnum, itemtype AS item_type,
         collection AS item_collection, subjects AS item_subjects, itembarcode,
         {src} AS src, rn
  FROM (SELECT *, row_number() OVER () AS rn FROM {table})
)"""


def latest_cte(source: str, name: str, where: str = "TRUE") -> str:
    """A CTE keeping the last record per non-null id among ``source`` rows matching ``where``."""
    return f"""{name} AS (
  SELECT * EXCLUDE (k) FROM (
    SELECT *, row_number() OVER (PARTITION BY event_id ORDER BY src DESC, rn DESC) AS k
    FROM {source} WHERE event_id IS NOT NULL AND ({where})
  ) WHERE k = 1
)"""


VALID = ("length(event_id) <= 32 AND coalesce(length(item_type) <= 16, TRUE) "
         "AND coalesce(length(item_collection) <= 16, TRUE) AND coalesce(length(item_callnum) <= 64, TRUE)")

KEY = "item_bibnum, item_type, item_collection, item_title, item_subjects"


def catalog_cte(source: str, name: str = "cat", label: str = "first_6mo_checkouts") -> str:
    """A CTE of the six-month catalog over the events of ``source``."""
    return f"""{name}_d AS (
  SELECT DISTINCT {KEY}, event_datetime FROM {source} WHERE event_datetime IS NOT NULL
),
{name}_w AS (
  SELECT *, min(event_datetime) OVER (PARTITION BY {KEY}) AS first_checkout FROM {name}_d
),
{name} AS (
  SELECT {KEY}, first_checkout,
         CAST(CASE WHEN item_bibnum IS NULL THEN 0
              ELSE count(*) FILTER (WHERE event_datetime < first_checkout + INTERVAL 6 MONTH) END AS BIGINT) AS {label}
  FROM {name}_w GROUP BY {KEY}, first_checkout
)"""


LOADED = "WITH " + events_cte() + ",\n" + latest_cte("ev", "lat", "event_datetime IS NOT NULL") + \
    ",\nloaded AS (SELECT * FROM lat WHERE " + VALID + ")"
LOADED_CATALOG = LOADED + ",\n" + catalog_cte("loaded")
