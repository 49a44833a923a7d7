"""Checkouts and catalog kept current at the cost of each delivery, not of all history.

The store only ever adds folders. A load writes its records, what they replace and how they
change the title keys' checkout times, and counts once it is entered in the list of loads;
what a stopped load left behind is never read. Two small tables spare reading history:

* ``ids`` says which month of which load may hold an id (by a 64-bit hash), so earlier
  versions of delivered records are looked up in those folders only;
* ``times`` counts the checkouts of each title key at each time, as additions and removals
  that add up over loads. Only keys with a change inside their first six months, or before
  them, are counted again, from the months that these windows cover.

A title's text is stored once, in the catalog; checkouts name it by the digest of its key.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from lendcast.functions.parse import checkout_time, key_id, plus_months, valid_lengths
from lendcast.operators.catalog import CATALOG_KEY, LABEL, window_counts
from lendcast.operators.checkouts import EVENT_COLUMNS, last_records, readable, shape_events, split_by_ids, table_rule
from lendcast.session import reuse
from lendcast.sources.feed import ORDER_COLUMNS, RAW_COLUMNS
from lendcast.sources.tables import COMPRESSION

_KEY_SCHEMA = "item_bibnum long, item_type string, item_collection string, item_title string, item_subjects string"
_KEY_TYPES = dict(column.split() for column in _KEY_SCHEMA.split(", "))
_ORDER_SCHEMA = "_src int, _file string, _row long"
TABLES = {
    "records": ", ".join(f"{c} string" for c in RAW_COLUMNS) + f", {_ORDER_SCHEMA}",
    "rejected": ", ".join(f"{c} string" for c in RAW_COLUMNS) + f", {_ORDER_SCHEMA}, reason string",
    "checkouts": f"event_id string, event_datetime timestamp_ntz, item_callnum string, {_ORDER_SCHEMA}, key binary, accepted boolean",
    "ids": "id_hash long, held_month string",
    "replaced": "event_id string, held_load string",
    "times": "key binary, event_datetime timestamp_ntz, n long",
    "mirrored": "event_date date",
    "catalog": f"first_checkout timestamp_ntz, {LABEL} long, key binary",
}
BY_MONTH = {"records", "checkouts", "times"}
LOADS = "number long, load string, source string, latest timestamp_ntz, n_checkouts long, n_titles long"
# The version of an id that a load replaces.
_OLD = f"struct<load: string, order: struct<{_ORDER_SCHEMA.replace(' ', ': ').replace(',: ', ', ')}>, key: binary, " \
       "event_datetime: timestamp_ntz, item_callnum: string, accepted: boolean>"
REPORT = "table_name string, n_before long, n_added long, n_removed long, n_changed long, n_after long"


def _month(time: str | Column) -> Column:
    return F.date_format(time, "yyyy-MM")


class CheckoutStore:
    """The store under ``root``; one writer at a time, any number of readers.

    ``key`` are the columns that tell catalog rows apart, ``accepted`` the condition on an id's last
    record to count (by default the checkout table's rules). ``keep_raw`` also stores the records as
    delivered and the rejected ones.
    """

    def __init__(self, spark: SparkSession, root: str, key: list[str] = CATALOG_KEY, accepted: Column | None = None,
                 keep_raw: bool = True):
        self.spark, self.root, self.key, self.keep_raw = spark, root.rstrip("/"), key, keep_raw
        self.accepted = valid_lengths() if accepted is None else accepted
        self.schemas = TABLES | {"catalog": ", ".join([TABLES["catalog"], *(f"{c} {_KEY_TYPES[c]}" for c in key)])}

    def loads(self) -> list[Row]:
        """Completed loads in order."""
        try:
            return self.spark.read.schema(LOADS).parquet(f"{self.root}/loads").orderBy("number").collect()
        except AnalysisException:
            return []

    def table(self, name: str) -> DataFrame:
        """All rows that completed loads added to a table, with their ``load`` (and ``month``)."""
        schema = self.schemas[name] + ", load string" + (", month string" if name in BY_MONTH else "")
        done = [load.load for load in self.loads()]
        if not done:
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(f"{self.root}/{name}").where(F.col("load").isin(done))

    def catalog(self) -> DataFrame:
        """The catalog after the last load, with the digest of each title key."""
        return self.table("catalog").where(F.col("load") == self.last_load().load).drop("load")

    def _current(self, rows: DataFrame) -> DataFrame:
        replaced = self.table("replaced").select("event_id", F.col("held_load").alias("load"))
        return rows.join(replaced, ["event_id", "load"], "left_anti")

    def checkouts(self) -> DataFrame:
        """One row per accepted checkout: the last record of each id, with the columns of the title key."""
        titles = self.catalog().select("key", *self.key)
        rows = self._current(self.table("checkouts")).where("accepted").join(titles, "key")
        return rows.select(*[c for c in EVENT_COLUMNS if c in rows.columns])

    def _held(self, batch: DataFrame) -> DataFrame:
        """The stored versions of the batch's ids, read from the folders that may hold them."""
        place = F.concat_ws("/", "load", "held_month").alias("place")
        hashes = batch.select(F.xxhash64("event_id").alias("id_hash"))
        # At most one row per stored folder reaches the driver.
        places = [r.place for r in self.table("ids").join(hashes, "id_hash", "left_semi").select(place).distinct().collect()]
        rows = self.table("checkouts").where(F.concat_ws("/", "load", "month").isin(places))
        held = self._current(split_by_ids(rows, batch)[0])
        return held.select("event_id", F.struct(
            "load", F.struct(*ORDER_COLUMNS).alias("order"), "key", "event_datetime", "item_callnum", "accepted").alias("old"))

    def load(self, raw: DataFrame, source: str, days: DataFrame | None = None) -> DataFrame:
        """Add raw records (with table order) and report what changed, per table.

        The last record of an id in table order wins, whichever load brings it, so loading
        records again changes neither checkouts nor catalog. Records that break a rule are also
        kept in ``rejected``, with the rule. ``source`` names the delivery; ``days`` (event_date)
        are the days that the load completes.
        """
        before = self.last_load()
        name = f"{before.number + 1:06}-{uuid.uuid4().hex}"

        def write(rows: DataFrame, table: str) -> DataFrame:
            # A feed comes in order of time, so its tasks hold few months each and write them where they are.
            columns = [c.split()[0] for c in self.schemas[table].split(", ")]
            by = ["month"] if table in BY_MONTH else []
            rows.select(*columns, *by).write.option("compression", COMPRESSION).partitionBy(*by).parquet(f"{self.root}/{table}/load={name}")
            return self.spark.read.schema(", ".join([self.schemas[table], *(["month string"] if table in BY_MONTH else [])])) \
                .parquet(f"{self.root}/{table}/load={name}")

        write(self.spark.createDataFrame([], TABLES["mirrored"]) if days is None else days, "mirrored")
        time = checkout_time("checkoutdatetime")
        if self.keep_raw:
            write(raw.withColumn("month", _month(time)), "records")
            reason = F.when(F.col("id").isNull(), "null_id").when(time.isNull(), "bad_time") \
                .otherwise(table_rule("id", "itemtype", "collection", "callnumber"))
            write(raw.withColumn("reason", reason).where("reason is not null"), "rejected")

        keyed = readable(shape_events(raw)).withColumns({"key": F.unhex(key_id(*self.key)), "accepted": self.accepted})
        batch = last_records(keyed.select("event_id", "event_datetime", "item_callnum", *ORDER_COLUMNS, "key", "accepted")) \
            .withColumn("month", _month("event_datetime"))
        if before.number:
            batch = reuse(batch)
            known = batch.join(self._held(batch), "event_id", "left")
        else:
            known = batch.withColumn("old", F.lit(None).cast(_OLD))
        fresh = reuse(known.where(F.col("old").isNull() | (F.struct(*ORDER_COLUMNS) > F.col("old.order"))))
        write(fresh, "checkouts")
        write(fresh.select(F.xxhash64("event_id").alias("id_hash"), F.col("month").alias("held_month")), "ids")
        write(fresh.where("old is not null").select("event_id", F.col("old.load").alias("held_load")), "replaced")

        added = fresh.where("accepted").select("key", "event_datetime", F.lit(1).alias("n"))
        removed = fresh.where("old.accepted").select("old.key", "old.event_datetime", F.lit(-1).alias("n"))
        # One shuffle both adds up and puts together what a month's folder holds.
        times = added.unionByName(removed).withColumn("month", _month("event_datetime")).repartition("month") \
            .groupBy("month", "key", "event_datetime").agg(F.sum("n").alias("n")).where("n != 0")
        times = write(times, "times")
        catalog, titles = self._refreshed(times, keyed.select("key", *self.key))
        write(catalog, "catalog")

        is_, was = F.col("accepted"), F.coalesce("old.accepted", F.lit(False))
        other = ~F.struct("key", "event_datetime", "item_callnum").eqNullSafe(F.struct("old.key", "old.event_datetime", "old.item_callnum"))
        rows = tuple(fresh.agg(F.count_if(is_ & ~was), F.count_if(~is_ & was), F.count_if(is_ & was & other)).first())
        latest = max(filter(None, (before.latest, raw.agg(F.max(time)).first()[0])), default=None)
        after = Row(number=before.number + 1, load=name, source=source, latest=latest, n_checkouts=before.n_checkouts + rows[0] - rows[1],
                    n_titles=before.n_titles + titles[0] - titles[1])
        self.spark.createDataFrame([tuple(after)], LOADS).coalesce(1).write.mode("append").parquet(f"{self.root}/loads")
        return self._report(before, after, rows, titles)

    def _refreshed(self, times: DataFrame, keys: DataFrame) -> tuple[DataFrame, tuple[int, int, int]]:
        """The catalog after ``times`` changed, and the numbers of keys added, removed and changed.

        ``keys`` describes the title keys that the load brings, and may hold others and repeat them.
        """
        before = self.catalog()
        end = plus_months("first_checkout", 6)
        changed = times.join(before.select("key", "first_checkout"), "key", "left").groupBy("key").agg(
            F.least(F.max("first_checkout"), F.min(F.when(F.col("n") > 0, F.col("event_datetime")))).alias("first"),
            F.bool_or(F.col("first_checkout").isNull() | (F.col("event_datetime") < end)).alias("counts"),
            F.bool_or((F.col("n") < 0) & (F.col("event_datetime") == F.col("first_checkout"))).alias("lost"))
        changed = reuse(changed.where("counts").drop("counts"))
        # A key that may have lost its first checkout can begin in any later month.
        window = F.sequence(F.trunc(F.to_date("first"), "month"), F.trunc(F.to_date(plus_months("first", 6)), "month"), F.expr("interval 1 month"))
        months = [r.month for r in changed.select(F.explode(window).alias("day")).select(_month("day").alias("month")).distinct().collect()]
        lost = changed.where("lost").agg(_month(F.min("first"))).first()[0]
        stored = self.table("times").where(F.col("month").isin(months) | (F.col("month") >= F.lit(lost)) if lost else F.col("month").isin(months))
        points = stored.select("key", "event_datetime", "n").unionByName(times.select("key", "event_datetime", "n")) \
            .join(changed.select("key"), "key", "left_semi").groupBy("key", "event_datetime").agg(F.sum("n").alias("n")).where("n > 0")
        counted = window_counts(reuse(points.select(F.col("key").alias("_kid"), "event_datetime")), 6).withColumnRenamed("_kid", "key")
        named = before.select("key", *self.key).unionByName(keys).distinct().join(changed.select("key"), "key", "left_semi")
        label = F.when(F.col("item_bibnum").isNull(), 0).otherwise(F.col("_count")).cast("long").alias(LABEL)
        after = reuse(named.join(counted, "key").select("key", *self.key, "first_checkout", label))
        old = before.join(changed.select("key"), "key", "left_semi").select("key", F.struct("first_checkout", LABEL).alias("old"))
        new = after.select("key", F.struct("first_checkout", LABEL).alias("new"))
        counts = old.join(new, "key", "full").agg(
            F.count_if(F.col("old").isNull()), F.count_if(F.col("new").isNull()), F.count_if(F.col("old") != F.col("new"))).first()
        return before.join(changed.select("key"), "key", "left_anti").unionByName(after), tuple(counts)

    def last_load(self) -> Row:
        """Number, source, latest checkout time and row counts of the last completed load."""
        loads = self.loads()
        return loads[-1] if loads else Row(number=0, load="", source="", latest=None, n_checkouts=0, n_titles=0)

    def unchanged(self) -> DataFrame:
        """The report of a run that had nothing to load."""
        return self._report(self.last_load(), self.last_load(), (0, 0, 0), (0, 0, 0))

    def _report(self, before: Row, after: Row, rows: tuple, titles: tuple) -> DataFrame:
        return self.spark.createDataFrame([("checkouts", before.n_checkouts, *rows, after.n_checkouts),
                                           ("catalog", before.n_titles, *titles, after.n_titles)], REPORT)
