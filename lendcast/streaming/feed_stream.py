"""Streaming the checkout feed: land records by day, keep tables current, validate, score.

Every job reads Parquet files as a stream with an explicit all-text schema
and keeps a checkpoint, so a restart resumes after the last committed
micro-batch. Sinks are made idempotent per micro-batch:

* appends go to a ``batch_id=N`` partition that a replayed batch overwrites;
* upserts append the batch to a change log (``ChangeLog``), resolved on read
  and compacted every few batches, so a batch costs its own size, not the
  table's;
* derived tables (daily counts, the catalog) rewrite only the day or title
  folders a batch touches, recomputed from the stored records, so a replay
  writes the same rows;
* small state (model weights) is versioned with the batch that produced it,
  so a replayed batch that was already applied is skipped.

Upserts keep the record that is last in table order (file name, then row
index), so the final tables equal a batch rebuild whatever the micro-batch
boundaries are.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lendcast.functions.parse import checkout_time, plus_months, valid_lengths
from lendcast.ml import passive_aggressive as pa
from lendcast.operators.catalog import CATALOG_KEY, LABEL, catalog
from lendcast.operators.checkout_store import CheckoutStore
from lendcast.operators.checkouts import latest_per_id, readable, rule_breaks, shape_events
from lendcast.sources.days import DAY
from lendcast.sources.feed import ORDER_COLUMNS, RAW_COLUMNS, RAW_SCHEMA, with_table_order
from lendcast.session import reuse
from lendcast.sources.tables import current_version, exists, publish_version

BATCH = "batch_id"


def stream_path(path: str) -> str:
    """A path the file stream source accepts.

    The source lists folders or glob patterns; a single ``.parquet`` file is
    turned into a pattern that matches exactly that file.
    """
    if path.endswith(".parquet"):
        return f"{path[:-1]}[{path[-1]}]"
    return path


def feed_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Raw feed records as a stream, with their table order."""
    reader = spark.readStream.schema(RAW_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return with_table_order(reader.parquet(stream_path(path)))


def run(stream: DataFrame, process: Callable[[DataFrame, int], None], checkpoint: str) -> None:
    """Process every available micro-batch with ``process``, then stop."""
    query = (
        stream.writeStream.foreachBatch(process)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def write_batch(df: DataFrame, path: str, batch_id: int, partition_by: list[str] | None = None) -> None:
    """Write one micro-batch's rows to ``path/batch_id=N``, replacing whatever a replay wrote there.

    Rows are clustered by the partition columns first, so a folder gets one
    file, or a few when it is too large for one task.
    """
    writer = (df.hint("rebalance", *map(F.col, partition_by)) if partition_by else df).write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(f"{path}/{BATCH}={batch_id}")


def read_batches(spark: SparkSession, path: str) -> DataFrame | None:
    """All micro-batch partitions written under ``path`` so far, or None."""
    return spark.read.parquet(path) if exists(spark, path) else None


class VersionedTable:
    """A table replaced as a whole per micro-batch; each version remembers its batch id."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def current(self) -> tuple[str | None, int]:
        """(folder of the current version, batch id that produced it); (None, -1) when empty."""
        version = current_version(self.spark, self.root)
        return (version, int(version.rsplit("/v-", 1)[1].split("-", 1)[0])) if version else (None, -1)

    def read(self) -> DataFrame | None:
        version, _ = self.current()
        return self.spark.read.parquet(version) if version else None

    def applied(self, batch_id: int) -> bool:
        """True when this batch (or a later one) already produced the current version."""
        return batch_id <= self.current()[1]

    def publish(self, df: DataFrame, batch_id: int) -> DataFrame:
        """Write ``df`` as the version of ``batch_id`` and switch readers to it."""
        return publish_version(df, self.root, name=f"{batch_id:012d}-")


class ChangeLog:
    """An upsert-by-id table kept as a compacted base plus one delta folder per micro-batch.

    Appending a micro-batch writes only that batch (idempotently, under its
    batch id); the current table -- the last record of each id in table
    order -- is resolved when read. Every ``compact_every`` batches the
    resolved table becomes the new base, and older deltas are ignored from
    then on, so reads stay bounded by the base plus a few deltas.
    """

    def __init__(self, spark: SparkSession, root: str, compact_every: int = 16):
        self.spark = spark
        self.base = VersionedTable(spark, f"{root}/base")
        self.deltas = f"{root}/deltas"
        self.compact_every = compact_every

    def records(self, before_batch: int | None = None) -> DataFrame | None:
        """Every stored version: the base and newer deltas (only those before ``before_batch``)."""
        base = self.base.read()
        base_batch = self.base.current()[1]
        parts = [base] if base is not None else []
        deltas = read_batches(self.spark, self.deltas)
        if deltas is not None:
            deltas = deltas.where(F.col(BATCH) > base_batch)
            if before_batch is not None:
                deltas = deltas.where(F.col(BATCH) < before_batch)
            parts.append(deltas.drop(BATCH))
        if not parts:
            return None
        out = parts[0]
        for p in parts[1:]:
            out = out.unionByName(p)
        return out

    def current(self) -> DataFrame | None:
        """The resolved table: one row per id."""
        recs = self.records()
        return latest_per_id(recs) if recs is not None else None

    def latest_of(self, ids: DataFrame, before_batch: int) -> DataFrame | None:
        """Current versions of the given ids as of before ``before_batch``."""
        recs = self.records(before_batch)
        return latest_per_id(recs.join(ids, "event_id", "left_semi")) if recs is not None else None

    def append(self, rows: DataFrame, batch_id: int) -> None:
        write_batch(rows, self.deltas, batch_id)

    def compact(self, batch_id: int) -> None:
        """Fold deltas into a new base every ``compact_every`` batches."""
        if (batch_id + 1) % self.compact_every == 0:
            self.base.publish(self.current(), batch_id)


def feed_to_days(spark: SparkSession, source: str, work: str, max_files: int | None = None) -> DataFrame:
    """Land records in day folders exactly once; unreadable ones go to a rejects folder.

    Each micro-batch also records how many rows it stored per day (and how
    many it rejected) under the same batch id, so the summary reads those
    small tables instead of the stored records, and a replayed batch replaces
    its counts together with its files.
    Returns rows per stored day and, on a null-day row, the rejected count.
    """
    def process(batch: DataFrame, batch_id: int) -> None:
        parsed = reuse(batch.select(*RAW_COLUMNS, "_file", "_row",
                                    F.to_date(checkout_time("checkoutdatetime")).alias(DAY)))
        write_batch(parsed.where(F.col(DAY).isNotNull()), f"{work}/days", batch_id, [DAY])
        write_batch(parsed.where(F.col(DAY).isNull()).drop(DAY), f"{work}/rejects", batch_id)
        write_batch(parsed.groupBy(DAY).agg(F.count(F.lit(1)).alias("n_rows")), f"{work}/day_counts", batch_id)

    run(feed_stream(spark, source, max_files), process, f"{work}/checkpoint")
    counts = read_batches(spark, f"{work}/day_counts")
    if counts is None:
        return spark.createDataFrame([], f"{DAY} date, n_rows long")
    return counts.groupBy(DAY).agg(F.sum("n_rows").alias("n_rows"))


def dedupe_events(spark: SparkSession, source: str, work: str, max_files: int | None = None,
                  compact_every: int = 16) -> DataFrame:
    """Keep a one-row-per-id checkout table current; corrections replace earlier versions."""
    table = ChangeLog(spark, f"{work}/checkouts", compact_every)

    def process(batch: DataFrame, batch_id: int) -> None:
        table.append(readable(shape_events(batch)).where(F.col("event_id").isNotNull()), batch_id)
        table.compact(batch_id)

    run(feed_stream(spark, source, max_files), process, f"{work}/checkpoint")
    return table.current()


def _touched_ids(log: ChangeLog, incoming: DataFrame, batch_id: int) -> DataFrame | None:
    """Current versions, before this batch, of the ids a batch brings."""
    return log.latest_of(incoming.select("event_id").distinct(), batch_id)


def daily_checkouts(spark: SparkSession, source: str, work: str, max_files: int | None = None,
                    compact_every: int = 16) -> DataFrame:
    """Checkouts and titles per day, recounting only the days each micro-batch touches.

    A day is touched when a batch adds a record on it or moves an id's
    current version away from it. Its counts are recomputed from the stored
    records (not patched), so replaying a batch rewrites the same values.
    """
    log = ChangeLog(spark, f"{work}/checkouts", compact_every)
    counts_path = f"{work}/daily"

    def process(batch: DataFrame, batch_id: int) -> None:
        incoming = readable(shape_events(batch)).where(F.col("event_id").isNotNull())
        previous = _touched_ids(log, incoming, batch_id)
        log.append(incoming, batch_id)
        touched = incoming.select(F.to_date("event_datetime").alias(DAY))
        if previous is not None:
            touched = touched.unionByName(previous.select(F.to_date("event_datetime").alias(DAY)))
        # One row per calendar day at most.
        touched = F.broadcast(touched.distinct())
        recs = log.records().withColumn(DAY, F.to_date("event_datetime"))
        ids = recs.join(touched, DAY, "left_semi").select("event_id").distinct()
        latest = latest_per_id(recs.join(ids, "event_id", "left_semi")).join(touched, DAY, "left_semi")
        per_day = latest.groupBy(DAY).agg(
            F.count(F.lit(1)).alias("n_checkouts"), F.count_distinct("item_bibnum").alias("n_titles"))
        rows = touched.join(per_day, DAY, "left").select(
            DAY, F.coalesce("n_checkouts", F.lit(0)).alias("n_checkouts"),
            F.coalesce("n_titles", F.lit(0)).alias("n_titles"), F.trunc(DAY, "month").alias("_month"))
        if exists(spark, counts_path):
            months = rows.select("_month").distinct()
            kept = spark.read.parquet(counts_path).join(months, "_month", "left_semi") \
                .join(touched, DAY, "left_anti")
            rows = rows.unionByName(kept.select(*rows.columns))
        # Counts are stored in month folders; a batch rewrites the months it touches.
        reuse(rows).repartition("_month").write.mode("overwrite").option("partitionOverwriteMode", "dynamic") \
            .partitionBy("_month").parquet(counts_path)
        log.compact(batch_id)

    run(feed_stream(spark, source, max_files), process, f"{work}/checkpoint")
    if not exists(spark, counts_path):
        return spark.createDataFrame([], f"{DAY} date, n_checkouts long, n_titles long")
    return spark.read.parquet(counts_path).where(F.col("n_checkouts") > 0) \
        .select(DAY, "n_checkouts", "n_titles")


CATALOG_BUCKETS = 64


def catalog_refresh(spark: SparkSession, source: str, work: str, max_files: int | None = None,
                    compact_every: int = 16, buckets: int = CATALOG_BUCKETS) -> DataFrame:
    """Keep the six-month catalog current, recomputing only the titles each micro-batch touches.

    The catalog is stored in ``buckets`` folders by title number; a batch
    rewrites only the folders of titles it touches (titles its records name,
    and titles an id moves away from). Rows are recomputed from the stored
    records, so a replayed batch writes the same rows.
    """
    log = ChangeLog(spark, f"{work}/checkouts", compact_every)
    path = f"{work}/catalog"
    bucket = F.pmod(F.xxhash64("item_bibnum"), F.lit(buckets)).alias("_bucket")

    def process(batch: DataFrame, batch_id: int) -> None:
        incoming = readable(shape_events(batch)).where(F.col("event_id").isNotNull())
        previous = _touched_ids(log, incoming, batch_id)
        log.append(incoming, batch_id)
        titles = incoming.select(F.col("item_bibnum").alias("_t"))
        if previous is not None:
            titles = titles.unionByName(previous.select(F.col("item_bibnum").alias("_t")))
        titles = reuse(titles.distinct())
        fresh = catalog(log.records(), dedup=True, rules=True, titles=titles.withColumnRenamed("_t", "item_bibnum"))
        touched_buckets = titles.select(F.pmod(F.xxhash64("_t"), F.lit(buckets)).alias("_bucket")).distinct()
        rows = fresh.select("*", bucket, F.lit(True).alias("_live"))
        if exists(spark, path):
            old = spark.read.parquet(path).join(touched_buckets, "_bucket", "left_semi").where("_live")
            rows = rows.unionByName(old.join(titles, old.item_bibnum.eqNullSafe(titles._t), "left_anti"))
        # A touched folder always gets a marker row, so emptied folders are replaced too.
        markers = touched_buckets.select(*[F.lit(None).cast(t).alias(c) for c, t in CATALOG_TYPES],
                                         "_bucket", F.lit(False).alias("_live"))
        reuse(rows.unionByName(markers)).repartition("_bucket").write.mode("overwrite") \
            .option("partitionOverwriteMode", "dynamic").partitionBy("_bucket").parquet(path)
        log.compact(batch_id)

    run(feed_stream(spark, source, max_files), process, f"{work}/checkpoint")
    if not exists(spark, path):
        return spark.createDataFrame([], ", ".join(f"{c} {t}" for c, t in CATALOG_TYPES))
    return spark.read.parquet(path).where("_live").drop("_bucket", "_live")


CATALOG_TYPES = [
    ("item_bibnum", "bigint"), ("item_type", "string"), ("item_collection", "string"),
    ("item_title", "string"), ("item_subjects", "string"), ("first_checkout", "timestamp_ntz"),
    ("first_6mo_checkouts", "bigint"),
]


def validate_feed(spark: SparkSession, source: str, work: str, max_files: int | None = None) -> DataFrame:
    """Count accepted and rejected records by reason; rejected ones go to a quarantine table."""
    def process(batch: DataFrame, batch_id: int) -> None:
        judged = batch.withColumn("reason", rule_breaks())
        write_batch(judged.where(F.col("reason").isNotNull()).select(*RAW_COLUMNS, "reason"),
                    f"{work}/quarantine", batch_id)
        write_batch(judged.groupBy(F.coalesce("reason", F.lit("ok")).alias("reason"))
                    .agg(F.count(F.lit(1)).alias("n_records")), f"{work}/counts", batch_id)

    run(feed_stream(spark, source, max_files), process, f"{work}/checkpoint")
    counts = read_batches(spark, f"{work}/counts")
    if counts is None:
        return spark.createDataFrame([], "reason string, n_records long")
    return counts.groupBy("reason").agg(F.sum("n_records").alias("n_records"))


def predict_releases(spark: SparkSession, source: str, model: PipelineModel, work: str) -> DataFrame:
    """Score announced titles with a loaded model as they arrive; each title is scored once."""
    schema = spark.read.parquet(source).schema
    stream = spark.readStream.schema(schema).parquet(stream_path(source))

    def process(batch: DataFrame, batch_id: int) -> None:
        fresh = batch.dropDuplicates(["item_bibnum"])
        done = read_batches(spark, f"{work}/predictions")
        if done is not None:
            fresh = fresh.join(done.where(F.col(BATCH) < batch_id).select("item_bibnum"), "item_bibnum", "left_anti")
        scored = model.transform(fresh)
        write_batch(scored.select("item_bibnum", F.col("prediction").alias("predicted_checkouts")),
                    f"{work}/predictions", batch_id)

    run(stream, process, f"{work}/checkpoint")
    done = read_batches(spark, f"{work}/predictions")
    if done is None:
        return spark.createDataFrame([], "item_bibnum long, predicted_checkouts double")
    return done.drop(BATCH)


def online_training(spark: SparkSession, source: str, vocab: dict[str, list[str]], start: str,
                    work: str, shards: int = 1, max_files: int | None = None) -> DataFrame:
    """Update PA-I weights from each micro-batch's newly finished titles.

    A title is finished once the stream has reached six months past its first
    checkout. Titles first checked out after ``start`` are learned once each,
    in the order their windows close; the weights are saved with the batch id.
    """
    log = ChangeLog(spark, f"{work}/checkouts")
    learned = f"{work}/learned"
    state = VersionedTable(spark, f"{work}/weights")
    names = pa.feature_names(vocab)

    def process(batch: DataFrame, batch_id: int) -> None:
        if state.applied(batch_id):
            return
        log.append(readable(shape_events(batch)).where(F.col("event_id").isNotNull()), batch_id)
        stored = log.records()
        times = latest_per_id(stored.select("event_id", *ORDER_COLUMNS, "event_datetime", valid_lengths().alias("_ok")))
        horizon = F.lit(times.where("_ok").agg(F.max("event_datetime")).first()[0]).cast("timestamp_ntz")
        cat = catalog(stored, dedup=True, rules=True).where(
            (F.col("first_checkout") > F.lit(start).cast("timestamp_ntz"))
            & (plus_months("first_checkout", 6) <= horizon))
        done = read_batches(spark, learned)
        if done is not None:
            done = done.where(F.col(BATCH) < batch_id)
            cat = cat.join(done, [cat[c].eqNullSafe(done[c]) for c in CATALOG_KEY], "left_anti")
        new_rows = reuse(cat.withColumn("label", F.col("first_6mo_checkouts").cast("double")))
        prev = state.read()
        w = np.zeros(len(names)) if prev is None else np.array(
            [r["weight"] for r in prev.orderBy("feature_index").collect()])
        w = pa.fit(new_rows, vocab, shards=shards, passes=1, start=w)
        write_batch(new_rows.select(*CATALOG_KEY), learned, batch_id)
        log.compact(batch_id)
        state.publish(spark.createDataFrame([(i, n, float(x)) for i, (n, x) in enumerate(zip(names, w))],
                                            "feature_index int, feature string, weight double"), batch_id)

    run(feed_stream(spark, source, max_files), process, f"{work}/checkpoint")
    return state.read().select("feature", "weight")


def finished_titles(spark: SparkSession, source: str, work: str, late_days: int = 180, max_files: int | None = None) -> DataFrame:
    """Release each title once, with its label, when its first six months and ``late_days`` more are over.

    Each micro-batch costs its own size: ``CheckoutStore`` counts only titles again whose first six months
    it changes. Time is the latest readable checkout time so far. Records that come after their title
    was released change nothing. The result is the table of released titles.
    """
    store = CheckoutStore(spark, f"{work}/store", ["item_bibnum"], F.col("item_bibnum").isNotNull(), keep_raw=False)
    released = f"{work}/released"

    def process(batch: DataFrame, batch_id: int) -> None:
        name = f"batch {batch_id}"
        if all(load.source != name for load in store.loads()):  # a replayed batch may have been loaded before
            store.load(batch, name)
        over = plus_months("first_checkout", 6) + F.make_dt_interval(F.lit(late_days))
        rows = store.catalog().where(over <= F.lit(store.last_load().latest).cast("timestamp_ntz"))
        done = read_batches(spark, released)
        if done is not None:
            rows = rows.join(done.where(F.col(BATCH) < batch_id).select("item_bibnum"), "item_bibnum", "left_anti")
        write_batch(rows.select("item_bibnum", "first_checkout", F.col(LABEL).alias("label")), released, batch_id)

    run(feed_stream(spark, source, max_files), process, f"{work}/checkpoint")
    done = read_batches(spark, released)
    return spark.createDataFrame([], "item_bibnum long, first_checkout timestamp_ntz, label long") if done is None else done.drop(BATCH)
