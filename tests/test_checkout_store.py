"""The store after several loads against a rebuild from all records. All records are made up for the tests."""

import collections
import datetime as dt
import glob
import random

import pytest

from lendcast.operators.catalog import CATALOG_KEY, catalog
from lendcast.operators.checkout_store import CheckoutStore
from lendcast.operators.checkouts import EVENT_COLUMNS, loaded_checkouts, shape_events
from lendcast.sources.feed import RAW_COLUMNS
from lendcast.streaming.feed_stream import finished_titles

SCHEMA = ", ".join(f"{c} string" for c in RAW_COLUMNS) + ", _src int, _file string, _row long"


def record(number, title, time, kind="adbk", callnumber="x"):
    return (number, "2010", title, "c", kind, "fic", callnumber, f"title {title}", "s", time if time is None else time + ":00.000")


def feed(spark, records, src):
    return spark.createDataFrame([(*r, src, "f", i) for i, r in enumerate(records)], SCHEMA)


def rows(df):
    return collections.Counter(map(tuple, df.collect()))


def assert_equals_rebuild(spark, store, records):
    events = shape_events(records)
    loaded = loaded_checkouts(events).select(*EVENT_COLUMNS)
    assert rows(store.checkouts()) == rows(loaded)
    columns = [*CATALOG_KEY, "first_checkout", "first_6mo_checkouts"]
    assert rows(store.catalog().select(*columns)) == rows(catalog(loaded).select(*columns))


def test_loads_add_up_to_a_rebuild(spark, tmp_path):
    draw, store, everything = random.Random(3), CheckoutStore(spark, str(tmp_path)), None
    day = lambda: (dt.datetime(2010, 1, 1) + dt.timedelta(days=draw.randrange(700), hours=draw.randrange(3))).strftime("%Y-%m-%dT%H:%M")
    for src in range(3):
        records = [record(f"id{draw.randrange(120)}", str(draw.randrange(8)) if draw.random() < 0.9 else "n/a", day(),
                          draw.choice(["adbk", "adbk", "a type of 20 letters"])) for _ in range(80)]
        records += [record(None, "1", day()), record("late", "1", None), records[0]]
        batch = feed(spark, records, src)
        everything = batch if everything is None else everything.unionByName(batch)
        report = {r.table_name: r for r in store.load(batch, f"batch {src}").collect()}
        assert report["checkouts"].n_after == store.checkouts().count() and report["catalog"].n_after == store.catalog().count()
    assert_equals_rebuild(spark, store, everything)
    assert store.table("rejected").where("reason = 'null_id'").count() == 3
    again = store.load(batch, "again").collect()
    assert [(r.n_added, r.n_removed, r.n_changed) for r in again] == [(0, 0, 0)] * 2
    assert_equals_rebuild(spark, store, everything)


def test_a_correction_moves_the_first_checkout_away(spark, tmp_path):
    store = CheckoutStore(spark, str(tmp_path))
    first = feed(spark, [record("a", "1", "2010-01-05T10:00"), record("b", "1", "2010-09-01T10:00"), record("c", "1", "2011-02-28T10:00")], 0)
    fixed = feed(spark, [record("a", "1", "2011-02-01T10:00")], 1)
    store.load(first, "first")
    report = {r.table_name: tuple(r)[1:] for r in store.load(fixed, "fixed").collect()}
    assert report == {"checkouts": (3, 0, 0, 1, 3), "catalog": (1, 0, 0, 1, 1)}
    assert_equals_rebuild(spark, store, first.unionByName(fixed))
    older = feed(spark, [record("b", "1", "2012-01-01T10:00")], -1)  # arrives last but comes before the others in table order
    assert [r.n_changed for r in store.load(older, "older").collect()] == [0, 0]


def test_untouched_months_are_not_read(spark, tmp_path):
    store = CheckoutStore(spark, str(tmp_path))
    records = [record(f"{m}-{i}", str(m), f"2010-{m:02}-0{1 + i}T10:00") for m in range(1, 13) for i in range(3)]
    store.load(feed(spark, records, 0), "first")
    # Spoil the checkouts of every month but March, and the times of every month before March.
    spoiled = [f for f in glob.glob(f"{tmp_path}/checkouts/*/*/*.parquet") if "month=2010-03" not in f]
    spoiled += [f for m in ("01", "02") for f in glob.glob(f"{tmp_path}/times/*/month=2010-{m}/*.parquet")]
    assert len(spoiled) >= 13
    for path in spoiled:
        with open(path, "wb") as file:
            file.write(b"spoiled")
        with open(f"{path.rsplit('/', 1)[0]}/.{path.rsplit('/', 1)[1]}.crc", "wb") as file:
            file.write(b"")
    report = store.load(feed(spark, [record("3-0", "3", "2010-03-09T10:00"), record("new", "3", "2010-04-01T10:00")], 1), "fix").collect()
    assert [tuple(r)[1:] for r in report] == [(36, 1, 0, 1, 37), (12, 0, 0, 1, 12)]
    assert store.catalog().where("item_bibnum = 3").select("first_checkout", "first_6mo_checkouts").first() == (dt.datetime(2010, 3, 2, 10), 4)


def test_title_text_is_stored_once_per_title(spark, tmp_path):
    store = CheckoutStore(spark, str(tmp_path))
    store.load(feed(spark, [record(f"{i}", "1", f"2010-01-0{1 + i}T10:00") for i in range(5)], 0), "first")
    assert not {"item_title", "item_subjects"} & set(spark.read.parquet(f"{tmp_path}/checkouts").columns)
    assert [tuple(r) for r in store.checkouts().select("item_title", "item_subjects").distinct().collect()] == [("title 1", "s")]


def test_a_stopped_load_leaves_no_trace(spark, tmp_path, monkeypatch):
    store, records = CheckoutStore(spark, str(tmp_path)), feed(spark, [record("a", "1", "2010-01-05T10:00")], 0)

    def stop(*_):
        raise RuntimeError("stopped")

    with monkeypatch.context() as patched:
        patched.setattr(CheckoutStore, "_refreshed", stop)
        with pytest.raises(RuntimeError):
            store.load(records, "first")
    assert store.checkouts().count() == 0
    store.load(records, "first")
    assert_equals_rebuild(spark, store, records)


def test_streamed_titles_are_released_once(spark, tmp_path):
    """Files arrive one per micro-batch, with late and corrected records, and the stream stops between."""
    draw = random.Random(8)
    source, work = str(tmp_path / "feed"), str(tmp_path / "work")
    start, records, seen = dt.datetime(2010, 1, 1), [], {}
    for file in range(4):
        batch = []
        for i in range(60):
            age = draw.randrange(150) if draw.random() < 0.3 else draw.randrange(20)  # days late
            time = start + dt.timedelta(days=240 * (file + 1) - age, hours=draw.randrange(24))
            number = f"{file}-{i}" if draw.random() < 0.9 else f"{file}-{draw.randrange(60)}"
            batch.append(record(number, str(draw.randrange(4 * (file + 1))), time.strftime("%Y-%m-%dT%H:%M")))
        spark.createDataFrame(batch, ", ".join(f"{c} string" for c in RAW_COLUMNS)).coalesce(1).write.parquet(f"{tmp_path}/new{file}")
        (tmp_path / "feed").mkdir(exist_ok=True)
        written, = glob.glob(f"{tmp_path}/new{file}/*.parquet")
        with open(written, "rb") as part, open(f"{source}/{file}.parquet", "wb") as copy:
            copy.write(part.read())
        records += batch
        if file % 2:  # two files wait at each start
            released = finished_titles(spark, source, work, max_files=1).collect()
            assert len({r.item_bibnum for r in released}) == len(released)
            assert seen.items() <= {r.item_bibnum: r for r in released}.items()
            seen = {r.item_bibnum: r for r in released}
    last = dict((r[0], r) for r in records)
    times, latest = collections.defaultdict(set), max(r[-1] for r in records)
    for r in last.values():
        times[int(r[2])].add(dt.datetime.fromisoformat(r[-1]))
    ends = spark.createDataFrame([(t, min(x)) for t, x in times.items()], "t long, first timestamp_ntz") \
        .selectExpr("t", "first", "first + interval 6 months as over").collect()
    want = {(r.t, r.first, sum(x < r.over for x in times[r.t])) for r in ends
            if r.over + dt.timedelta(days=180) <= dt.datetime.fromisoformat(latest)}
    assert {tuple(r) for r in seen.values()} == want and want


def test_records_are_stored_by_the_tasks_that_read_them(spark, tmp_path):
    records = feed(spark, [record(f"{i}", "1", f"2010-01-{10 + i}T10:00") for i in range(8)], 0).repartitionByRange(2, "_row").cache()
    assert [r.n_after for r in CheckoutStore(spark, str(tmp_path)).load(records, "first").collect()] == [8, 1]
    # A shuffle by month would put them into one file.
    assert [len(glob.glob(f"{tmp_path}/{table}/*/month=2010-01/*.parquet")) for table in ("records", "checkouts")] == [2, 2]
