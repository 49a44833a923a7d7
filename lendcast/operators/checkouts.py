"""From raw feed records to checkouts: typing, shaping, de-duplication and rules.

The feed repeats records, corrects them under the same id and delivers some
late. "Last record of an id wins" is decided by table order (see
``sources.feed``), which makes every derived table deterministic.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lendcast.functions.parse import (
    MAX_CALLNUM, MAX_CODE, MAX_ID, checkout_time, digits_to_long, is_digits, valid_lengths,
)
from lendcast.session import reuse
from lendcast.sources.feed import ORDER_COLUMNS

# So many 64-bit hashes are sent to every task at most; more are joined by shuffle.
MOST_SENT_HASHES = 4_000_000

# Columns of the checkout (mirror) table, in table order.
EVENT_COLUMNS = [
    "event_id", "event_datetime", "item_bibnum", "item_title",
    "item_callnum", "item_type", "item_collection", "item_subjects",
]
# The order of fields in a bulk-load line.
LOAD_COLUMNS = [
    "event_id", "item_bibnum", "item_type", "item_collection",
    "item_callnum", "item_title", "item_subjects", "event_datetime",
]
# Raw field -> checkout table column (by name, never by position).
RENAMES = {
    "id": "event_id",
    "checkoutdatetime": "event_datetime",
    "bibnumber": "item_bibnum",
    "itemtitle": "item_title",
    "callnumber": "item_callnum",
    "itemtype": "item_type",
    "collection": "item_collection",
    "subjects": "item_subjects",
}


def _order_cols(df: DataFrame) -> list[str]:
    return [c for c in ORDER_COLUMNS if c in df.columns]


def typed_records(raw: DataFrame) -> DataFrame:
    """Type raw records: year and title number as bigint, time as timestamp; text unchanged."""
    return raw.select(
        "id",
        digits_to_long("checkoutyear").alias("checkoutyear"),
        digits_to_long("bibnumber").alias("bibnumber"),
        "itembarcode", "itemtype", "collection", "callnumber", "itemtitle", "subjects",
        checkout_time("checkoutdatetime").alias("checkoutdatetime"),
        *_order_cols(raw),
    )


def shape_events(raw: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Raw records as checkout-table rows: typed, renamed by name, year and barcode dropped.

    Rows with nulls are kept. ``keep`` carries extra raw columns along (for
    example ``itembarcode`` for copy counts).
    """
    typed = {
        "id": F.col("id"),
        "checkoutdatetime": checkout_time("checkoutdatetime"),
        "bibnumber": digits_to_long("bibnumber"),
    }
    cols = [typed.get(src, F.col(src)).alias(dst) for src, dst in RENAMES.items()]
    by_name = {dst: c for (src, dst), c in zip(RENAMES.items(), cols)}
    return raw.select(
        *[by_name[c] for c in EVENT_COLUMNS],
        *[F.col(k) for k in keep],
        *_order_cols(raw),
    )


def latest_per_id(df: DataFrame, id_col: str = "event_id", keep_null_ids: bool = False) -> DataFrame:
    """Keep the last record of each id in table order.

    The hash shuffle is on the id, which is close to unique, so no task holds
    more than the copies of one id. Records with a null id are not one group:
    they are dropped, or with ``keep_null_ids`` passed through untouched.
    """
    order = [F.col(c).desc() for c in _order_cols(df)]
    w = Window.partitionBy(id_col).orderBy(*order)
    latest = (
        df.where(F.col(id_col).isNotNull())
        .withColumn("_rank", F.row_number().over(w))
        .where(F.col("_rank") == 1)
        .drop("_rank")
    )
    if keep_null_ids:
        latest = latest.unionByName(df.where(F.col(id_col).isNull()))
    return latest


def _divided(rows: DataFrame, hashes: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Rows whose ``_hash`` is among the few ``hashes``, and all others; no row is moved."""
    return tuple(rows.join(F.broadcast(hashes), "_hash", how).drop("_hash") for how in ("left_semi", "left_anti"))


def last_records(df: DataFrame, id_col: str = "event_id", keep_null_ids: bool = False) -> DataFrame:
    """As ``latest_per_id``, for stored tables in which most ids occur once.

    Only 64-bit hashes of the ids are shuffled to find those that may repeat, and only their
    records are sorted; all others stay where they are read. Runs a job to find the hashes.
    """
    hashed = df.withColumn("_hash", F.xxhash64(id_col))
    counts = hashed.where(F.col(id_col).isNotNull()).groupBy("_hash").agg(F.count(F.lit(1)).alias("_n"))
    repeated = reuse(counts.where("_n > 1").select("_hash"))
    if repeated.count() > MOST_SENT_HASHES:
        return latest_per_id(df, id_col, keep_null_ids)
    several, once = _divided(hashed, repeated)
    if not keep_null_ids:
        once = once.where(F.col(id_col).isNotNull())
    return once.unionByName(latest_per_id(several, id_col, keep_null_ids))


def split_by_ids(rows: DataFrame, ids: DataFrame, id_col: str = "event_id") -> tuple[DataFrame, DataFrame]:
    """Stored rows whose id is in ``ids``, and all others. As in ``last_records``, few rows are moved."""
    ids = ids.select(id_col)
    hashed = rows.withColumn("_hash", F.xxhash64(id_col))
    shared = reuse(hashed.select("_hash").join(ids.select(F.xxhash64(id_col).alias("_hash")), "_hash", "left_semi").distinct())
    if shared.count() > MOST_SENT_HASHES:
        return rows.join(ids, id_col, "left_semi"), rows.join(ids, id_col, "left_anti")
    near, apart = _divided(hashed, shared)
    return near.join(ids, id_col, "left_semi"), apart.unionByName(near.join(ids, id_col, "left_anti"))


def readable(events: DataFrame) -> DataFrame:
    """Events whose checkout time could be read."""
    return events.where(F.col("event_datetime").isNotNull())


def checkouts(events: DataFrame, require_bibnum: bool = False) -> DataFrame:
    """One checkout per non-null id: its last readable record in table order.

    With ``require_bibnum`` only records with a readable title number compete.
    """
    ev = readable(events)
    if require_bibnum:
        ev = ev.where(F.col("item_bibnum").isNotNull())
    return latest_per_id(ev)


def loaded_checkouts(events: DataFrame) -> DataFrame:
    """Rows the checkout table accepts: last readable record per id, then the table's rules.

    The rules (id present and at most 32 characters, codes at most 16, call
    number at most 64) apply to the winning record, so an id whose last
    record breaks them is left out entirely.
    """
    return latest_per_id(readable(events)).where(valid_lengths())


def table_rule(id_col: str = "event_id", type_col: str = "item_type",
               collection_col: str = "item_collection", callnum_col: str = "item_callnum") -> Column:
    """The first length rule of the checkout table a row breaks, or null."""
    return (
        F.when(F.char_length(id_col) > MAX_ID, "id_too_long")
        .when(F.char_length(type_col) > MAX_CODE, "type_too_long")
        .when(F.char_length(collection_col) > MAX_CODE, "collection_too_long")
        .when(F.char_length(callnum_col) > MAX_CALLNUM, "callnum_too_long")
    )


def rule_breaks() -> Column:
    """The first rule a raw record breaks, or null when it is accepted.

    Order: null_id, bad_time, bad_bibnum, type_too_long, collection_too_long,
    callnum_too_long. Lengths count characters, spaces included.
    """
    return (
        F.when(F.col("id").isNull(), "null_id")
        .when(checkout_time("checkoutdatetime").isNull(), "bad_time")
        .when(~F.coalesce(is_digits("bibnumber"), F.lit(False)), "bad_bibnum")
        .when(F.char_length("itemtype") > MAX_CODE, "type_too_long")
        .when(F.char_length("collection") > MAX_CODE, "collection_too_long")
        .when(F.char_length("callnumber") > MAX_CALLNUM, "callnum_too_long")
    )


def constraint_violations(raw: DataFrame) -> DataFrame:
    """Every breach of the checkout table's declared rules, one row per (rule, id).

    ``duplicate_id`` counts all records of the id; the other rules count the
    breaking records. Null ids form a single ``null_id`` row.
    """
    breaks = {
        "null_id": F.col("id").isNull(),
        "id_too_long": F.char_length("id") > MAX_ID,
        "type_too_long": F.char_length("itemtype") > MAX_CODE,
        "collection_too_long": F.char_length("collection") > MAX_CODE,
        "callnum_too_long": F.char_length("callnumber") > MAX_CALLNUM,
    }
    # One pass: per id, its record count and how many of its records break each rule.
    per_id = raw.groupBy(F.col("id").alias("event_id")).agg(
        F.count(F.lit(1)).alias("_all"),
        *[F.count_if(cond).alias(rule) for rule, cond in breaks.items()],
    )
    duplicate = F.when(F.col("event_id").isNotNull() & (F.col("_all") > 1), F.col("_all")).otherwise(0)
    pairs = F.array(
        *[F.struct(F.lit(rule).alias("violated_rule"), F.col(rule).alias("n_records")) for rule in breaks],
        F.struct(F.lit("duplicate_id").alias("violated_rule"), duplicate.alias("n_records")),
    )
    return per_id.select("event_id", F.inline(pairs)).where(F.col("n_records") > 0) \
        .select("violated_rule", "event_id", "n_records")

