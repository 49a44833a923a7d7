"""The title catalog: each title key with its first checkout and early-demand label.

The label of a key K is the number of checkouts (by default: distinct
checkout times) in the half-open window from its first checkout to six
calendar months later.

Plan shape. A single popular title can hold a large share of all records, so
no step may send all of one key's rows to one task:

1. ``first`` per key by a partially aggregated ``groupBy`` (map-side combine).
2. Checkout times meet their key's window by key and half-year (for a window of
   six months), so a task holds half a year of one title at most. Times outside
   the window end there.
3. Distinct times are found in the same place and counted, partially aggregated.

Wide text keys are replaced by a 16-byte digest (``key_id``) for these steps; the
text itself travels once per key and task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lendcast.functions.parse import key_id, plus_months, valid_lengths
from lendcast.operators.checkouts import last_records
from lendcast.sources.feed import ORDER_COLUMNS
from lendcast.session import reuse

# The catalog key: a title number with its descriptive attributes.
CATALOG_KEY = ["item_bibnum", "item_type", "item_collection", "item_title", "item_subjects"]
LABEL = "first_6mo_checkouts"


def distinct_checkouts(events: DataFrame, key: list[str] = CATALOG_KEY,
                       ts: str = "event_datetime") -> DataFrame:
    """One row per distinct (key, checkout time); rows without a time are dropped."""
    return events.where(F.col(ts).isNotNull()).select(*key, ts).distinct()


def window_counts(points: DataFrame, months: int, ts: str = "event_datetime", distinct_times: bool = False) -> DataFrame:
    """Per ``_kid``: its first time and the number of points with ``first <= ts < first + months``.

    ``points`` holds (_kid, ts); with ``distinct_times`` equal ones count once. Returns
    (_kid, first_checkout, _count).
    """
    # Calendar spans as long as the window, which therefore lies in two neighbouring ones.
    span = lambda time: F.floor((12 * F.year(time) + F.month(time)) / months)
    end = plus_months("_first", months)
    windows = points.groupBy("_kid").agg(F.min(ts).alias("_first")).select(
        "_kid", end.alias("_end"), F.explode(F.array(span("_first"), span("_first") + 1)).alias("_span"))
    inside = points.withColumn("_span", span(ts)).join(windows, ["_kid", "_span"]).where(F.col(ts) < F.col("_end"))
    if distinct_times:
        inside = inside.select("_kid", "_span", ts).distinct()  # where the join left them
    return inside.groupBy("_kid").agg(F.min(ts).alias("first_checkout"), F.count(F.lit(1)).alias("_count"))


def catalog(events: DataFrame, months: int | None = 6, key: list[str] = CATALOG_KEY,
            distinct_times: bool = True, label: str = LABEL, ts: str = "event_datetime",
            dedup: bool = False, rules: bool = False, keep_null_ids: bool = False,
            titles: DataFrame | None = None) -> DataFrame:
    """The catalog: one row per key with ``first_checkout`` and the window label.

    ``months=None`` counts over all time (the lifetime count). Nulls in the key
    form their own groups. A key with a null ``item_bibnum`` gets label 0; a
    key with no readable time gets no row.

    With ``dedup`` the records are reduced to the last readable record per id
    here (``rules`` then also drops winners breaking the checkout table's
    rules; ``keep_null_ids`` keeps id-less records), without moving the key's text.
    ``titles`` (a one-column ``item_bibnum`` table, nulls matching nulls)
    limits the result to those title numbers; it applies after the id
    de-duplication, which has to see every record.
    """
    readable_ev = events.where(F.col(ts).isNotNull())
    kid = F.unhex(key_id(*key)).alias("_kid")
    if dedup:
        flags = [valid_lengths().alias("_ok")] if rules else []
        narrow = readable_ev.select("event_id", *[c for c in ORDER_COLUMNS if c in events.columns],
                                    kid, ts, "item_bibnum", *flags)
        narrow = last_records(narrow, keep_null_ids=keep_null_ids)
        if rules:
            narrow = narrow.where("_ok")
        if titles is not None:
            narrow = only_titles(narrow, titles)
            readable_ev = only_titles(readable_ev, titles)
        ev = reuse(narrow.select("_kid", ts))
    else:
        ev = reuse(readable_ev.select(kid, ts))
    # Grouping on the key columns themselves keeps this a hash aggregate
    # (string aggregation buffers would force a sort-based one), and the
    # map-side partial aggregate sends each key's text once per task.
    return labelled(readable_ev.select(kid, *key).distinct(), ev, months, key, distinct_times, label, ts)


def labelled(keys: DataFrame, points: DataFrame, months: int | None = 6, key: list[str] = CATALOG_KEY,
             distinct_times: bool = True, label: str = LABEL, ts: str = "event_datetime") -> DataFrame:
    """Catalog rows of the ``keys`` (_kid and the key's columns) that have ``points`` (_kid, ts)."""
    if months is None:
        counts = (points.distinct() if distinct_times else points).groupBy("_kid").agg(
            F.min(ts).alias("first_checkout"), F.count(F.lit(1)).alias("_count"))
    else:
        counts = window_counts(points, months, ts, distinct_times)
    value = F.when(F.col("item_bibnum").isNull(), F.lit(0)).otherwise(F.col("_count")) \
        if "item_bibnum" in key else F.col("_count")
    return keys.join(counts, "_kid").select(*key, "first_checkout", value.cast("bigint").alias(label))


def only_titles(df: DataFrame, titles: DataFrame) -> DataFrame:
    """Rows of the title numbers in ``titles``; null matches null."""
    t = titles.select(F.col("item_bibnum").alias("_t")).distinct()
    return df.join(t, df.item_bibnum.eqNullSafe(t._t), "left_semi")


def catalog_by_title(events: DataFrame, months: int = 6) -> DataFrame:
    """One row per title number, described by its earliest record.

    Ties on the earliest time go to the smallest id, then the smallest type,
    collection, title and subjects (nulls last). The label counts distinct
    times of the title over all its attribute variants.
    """
    attrs = ["item_type", "item_collection", "item_title", "item_subjects"]
    ev = events.where(F.col("event_datetime").isNotNull() & F.col("item_bibnum").isNotNull()) \
        .select("item_bibnum", "event_id", "event_datetime", *attrs)
    # min over a struct orders field by field; nulls sort first in a struct
    # comparison, so each text field is preceded by a null flag to put nulls last.
    rank = F.struct(
        F.col("event_datetime"),
        F.col("event_id").isNull(), F.col("event_id"),
        *[x for c in attrs for x in (F.col(c).isNull(), F.col(c))],
    )
    firsts = ev.groupBy("item_bibnum").agg(F.min(F.struct(rank.alias("r"), *attrs)).alias("_m"))
    firsts = firsts.select(
        F.col("item_bibnum").alias("_kid"), "item_bibnum",
        F.col("_m.r.event_datetime").alias("first_checkout"),
        *[F.col(f"_m.{c}").alias(c) for c in attrs],
    )
    counts = window_counts(
        reuse(ev.select(F.col("item_bibnum").alias("_kid"), "event_datetime")), months, distinct_times=True,
    ).drop("first_checkout")
    return firsts.join(counts, "_kid").select(
        "item_bibnum", "first_checkout", *attrs, F.col("_count").cast("bigint").alias(LABEL),
    )


def cohort(catalog_df: DataFrame, start: str, end: str, col: str = "first_checkout") -> DataFrame:
    """Titles whose first checkout lies strictly between two dates (midnight timestamps)."""
    lo = F.lit(start).cast("timestamp_ntz")
    hi = F.lit(end).cast("timestamp_ntz")
    return catalog_df.where((F.col(col) > lo) & (F.col(col) < hi))


def with_label(df: DataFrame, source: str = LABEL) -> DataFrame:
    """Attach the training target ``label`` (a double) taken unchanged from ``source``."""
    return df.withColumn("label", F.col(source).cast("double"))


def finished_by(catalog_df: DataFrame, as_of: str, months: int = 6) -> DataFrame:
    """Keys whose labelling window had closed by ``as_of``."""
    return catalog_df.where(plus_months("first_checkout", months) <= F.lit(as_of).cast("timestamp_ntz"))
