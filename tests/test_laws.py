"""Reruns, replays and restarts: the laws the maintenance and streaming jobs promise."""

import datetime as dt

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from lendcast.operators.checkouts import checkouts, shape_events
from lendcast.plans import mirror_jobs
from lendcast.sources.feed import RAW_SCHEMA, read_feed
from lendcast.streaming import feed_stream as fs


def test_backfill_twice_takes_no_days(spark, small_dir, tmp_path):
    out = str(tmp_path / "mirror")
    first = mirror_jobs.mirror_gap_days(spark, small_dir, limit=5, out_dir=out).collect()
    assert len(first) == 5
    second_limit = mirror_jobs.mirror_gap_days(spark, small_dir, limit=5, out_dir=out).collect()
    assert {r["event_date"] for r in first}.isdisjoint({r["event_date"] for r in second_limit})
    rest = mirror_jobs.mirror_gap_days(spark, small_dir, out_dir=out).count()
    assert rest > 0
    assert mirror_jobs.mirror_gap_days(spark, small_dir, out_dir=out).count() == 0


def test_refetching_a_day_leaves_other_days(spark, small_dir, tmp_path):
    out = str(tmp_path / "mirror")
    log = mirror_jobs.mirror_gap_days(spark, small_dir, limit=20, out_dir=out)
    stored = {r["event_date"]: r["n_rows"] for r in log.collect()}
    day = max(d for d, n in stored.items() if n > 0)
    again = mirror_jobs.mirror_one_day(spark, small_dir, day=str(day), out_dir=out).count()
    assert again == stored[day]
    after = spark.read.parquet(f"{out}/days").groupBy("event_date").count().collect()
    assert {r["event_date"]: r["count"] for r in after} == {d: n for d, n in stored.items() if n > 0}


# Made-up feed records, split over three files to make three micro-batches.
def _record(i, when, bib="1", typ="acbk", coll="nanf"):
    return (f"{i:032x}", "2019", bib, "0010", typ, coll, "FIC X", "Tide Atlas", "Oceans, Maps", when)


FILES = [
    [_record(1, "2019-01-31T10:00:00.000"), _record(2, "2019-01-31T10:00:00.000"), _record(3, "bad")],
    [_record(1, "2019-02-01T09:00:00.000"), _record(4, "2019-07-31T10:00:00.000", typ="x" * 17)],
    [_record(5, "2018-12-30T08:00:00.000", bib="2"), (None,) + _record(6, "2019-03-01T00:00:00.000")[1:]],
]


def _land(folder, parts, first=0):
    names = [f.name for f in RAW_SCHEMA.fields]
    for n, rows in enumerate(parts, start=first):
        table = pa.table({c: [r[i] for r in rows] for i, c in enumerate(names)},
                         schema=pa.schema([(c, pa.string()) for c in names]))
        pq.write_table(table, f"{folder}/landing/part-{n:03d}.parquet")


@pytest.fixture()
def landing(spark, tmp_path):
    (tmp_path / "landing").mkdir()
    return str(tmp_path)


def _batch_checkouts(spark, folder):
    return sorted(map(tuple, checkouts(shape_events(read_feed(spark, f"{folder}/landing")))
                      .select("event_id", "event_datetime", "item_bibnum").collect()), key=str)


def test_stream_equals_batch_across_batches_and_restart(spark, landing):
    _land(landing, FILES[:2])
    work = f"{landing}/work"
    fs.dedupe_events(spark, f"{landing}/landing", work, max_files=1)
    _land(landing, FILES[2:], first=2)
    table = fs.dedupe_events(spark, f"{landing}/landing", work, max_files=1)
    got = sorted(map(tuple, table.select("event_id", "event_datetime", "item_bibnum").collect()), key=str)
    assert got == _batch_checkouts(spark, landing)
    assert [r for r in got if r[0] == f"{1:032x}"][0][1] == dt.datetime(2019, 2, 1, 9)


def test_stream_catalog_and_counts(spark, landing):
    _land(landing, FILES)
    cat = fs.catalog_refresh(spark, f"{landing}/landing", f"{landing}/cat", max_files=1)
    got = {(r["item_bibnum"], r["first_checkout"]): r["first_6mo_checkouts"] for r in cat.collect()}
    assert got == {(1, dt.datetime(2019, 1, 31, 10)): 2, (2, dt.datetime(2018, 12, 30, 8)): 1}
    reasons = {r["reason"]: r["n_records"] for r in fs.validate_feed(spark, f"{landing}/landing", f"{landing}/v", 1).collect()}
    assert reasons == {"ok": 4, "bad_time": 1, "type_too_long": 1, "null_id": 1}
    days = {r["event_date"]: r["n_rows"] for r in fs.feed_to_days(spark, f"{landing}/landing", f"{landing}/d", 1).collect()}
    assert days[None] == 1 and sum(days.values()) == 7


def test_versioned_table_knows_applied_batches(spark, tmp_path):
    table = fs.VersionedTable(spark, str(tmp_path / "t"))
    assert not table.applied(0)
    table.publish(spark.range(3), 4)
    assert table.applied(4) and table.applied(2) and not table.applied(5)
    assert table.read().count() == 3


def test_stream_daily_counts_with_compaction(spark, landing):
    _land(landing, FILES)
    got = {r["event_date"]: (r["n_checkouts"], r["n_titles"]) for r in
           fs.daily_checkouts(spark, f"{landing}/landing", f"{landing}/daily", max_files=1, compact_every=2).collect()}
    assert got == {dt.date(2019, 2, 1): (1, 1), dt.date(2019, 1, 31): (1, 1), dt.date(2019, 7, 31): (1, 1),
                   dt.date(2018, 12, 30): (1, 1)}
    table = fs.dedupe_events(spark, f"{landing}/landing", f"{landing}/dedupe", max_files=1, compact_every=2)
    got_rows = sorted(map(tuple, table.select("event_id", "event_datetime", "item_bibnum").collect()), key=str)
    assert got_rows == _batch_checkouts(spark, landing)


def test_loading_twice_loads_and_quarantines_nothing_new(spark, small_dir, tmp_path):
    out = str(tmp_path / "load")
    first = mirror_jobs.load_mirror_since(spark, small_dir, out_dir=out).count()
    quarantined = spark.read.parquet(f"{out}/quarantine").count()
    assert mirror_jobs.load_mirror_since(spark, small_dir, out_dir=out).count() == first
    assert spark.read.parquet(f"{out}/quarantine").count() == quarantined


def test_online_training_orders_records_without_their_text(spark, landing, monkeypatch):
    latest, ordered = fs.latest_per_id, []
    monkeypatch.setattr(fs, "latest_per_id", lambda rows: ordered.append(rows.columns) or latest(rows))
    _land(landing, [[_record(1, "2018-01-31T10:00:00.000"), _record(2, "2018-09-01T10:00:00.000", bib="2")],
                    [_record(3, "2018-09-02T10:00:00.000", bib="2")]])
    vocab = {"item_type": ["acbk"], "item_collection": ["nanf"]}
    learned = fs.online_training(spark, f"{landing}/landing", vocab, "2018-01-01", f"{landing}/out", max_files=1)
    assert [round(r.weight, 9) for r in learned.collect()] == [0.3] * 3  # title 1 is learned once
    assert ordered and not any("item_title" in columns for columns in ordered)


def test_catalog_refresh_orders_records_without_their_text(spark, landing, monkeypatch):
    latest, ordered = fs.latest_per_id, []
    monkeypatch.setattr(fs, "latest_per_id", lambda rows: ordered.append(rows.columns) or latest(rows))
    _land(landing, [[_record(1, "2018-01-31T10:00:00.000"), _record(2, "2018-07-31T10:00:00.000"), _record(1, "2018-02-01T10:00:00.000")]])
    found = fs.catalog_refresh(spark, f"{landing}/landing", f"{landing}/out").collect()
    assert [(r.item_bibnum, r.first_checkout.day, r.first_6mo_checkouts) for r in found] == [(1, 1, 2)]
    assert not any("item_title" in columns for columns in ordered)
