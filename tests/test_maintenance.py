"""Small cases worked out by hand: later deliveries, empty days, stopped writes, odd text. All records are made up."""

import datetime as dt

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import functions as F

from lendcast.functions.parse import checkout_time, digits_to_long
from lendcast.operators import comparables
from lendcast.operators.checkouts import rule_breaks, typed_records
from lendcast.operators.mirror import load_since, refetch_day, store_all, store_delivery
from lendcast.sources.days import with_day
from lendcast.sources.feed import RAW_SCHEMA, checkout_feed, feed_updates
from lendcast.sources.tables import publish_version, read_versioned
from lendcast.sources.tsv import read_tsv, write_tsv

NAMES = [f.name for f in RAW_SCHEMA.fields]


def record(i, when, bib="1", title="Tide Atlas", typ="acbk"):
    return (f"{i:032x}", "2018", bib, "0010", typ, "nanf", "FIC X", title, "Oceans", when)


def write(folder, **tables):
    for name, rows in tables.items():
        columns = {c: pa.array([r[i] for r in rows], pa.string()) for i, c in enumerate(NAMES)}
        pq.write_table(pa.table(columns), f"{folder}/{name}.parquet")
    return str(folder)


def test_a_trailing_newline_is_no_number_and_no_time(spark):
    row = spark.createDataFrame([("12\n", "2018-01-02T03:04:05.000\n")], "b string, t string")
    assert row.select(digits_to_long("b"), checkout_time("t")).first() == (None, None)


def test_long_digit_runs_are_valid_title_numbers(spark, tmp_path):
    data = write(tmp_path, checkout_feed=[record(1, "2018-01-02T03:04:05.000", bib="9" * 30), record(2, "2018-01-02T03:04:05.000", bib="9x")])
    reasons = checkout_feed(spark, data).select("id", rule_breaks().alias("r")).orderBy("id").collect()
    assert [r.r for r in reasons] == [None, "bad_bibnum"]


def test_carriage_returns_survive_tsv(spark, tmp_path):
    rows = spark.createDataFrame([("a\rb\r\nc",), ("d\n",)], "x string")
    write_tsv(rows, str(tmp_path / "t"))
    assert sorted(r.x for r in read_tsv(spark, str(tmp_path / "t"), rows.schema).collect()) == ["a\rb\r\nc", "d\n"]


def test_a_correction_in_a_later_load_wins(spark, tmp_path):
    index = spark.sql("SELECT DATE'2018-01-02' AS event_date, true AS mirrored UNION ALL SELECT DATE'2018-01-03', true")
    old, new = record(1, "2018-01-02T10:00:00.000"), record(1, "2018-01-03T10:00:00.000", bib="5")
    (tmp_path / "a").mkdir()
    (tmp_path / "b").mkdir()
    for folder, rows in (("a", [old]), ("b", [old, new])):
        typed = with_day(typed_records(checkout_feed(spark, write(tmp_path / folder, checkout_feed=rows))), "checkoutdatetime")
        loaded = load_since(typed, index, "2018-01-01", str(tmp_path / "t"), str(tmp_path / "q"))
    assert [r.item_bibnum for r in loaded.collect()] == [5]


def test_a_refetched_day_can_become_empty(spark, tmp_path):
    index = spark.sql("SELECT DATE'2018-01-02' AS event_date, false AS mirrored")
    for n, rows in enumerate(([record(1, "2018-01-02T10:00:00.000")], [record(1, "2018-01-03T10:00:00.000")])):
        (tmp_path / str(n)).mkdir()
        feed = checkout_feed(spark, write(tmp_path / str(n), checkout_feed=rows))
        day = refetch_day(spark, feed, index, "2018-01-02", str(tmp_path / "days"), str(tmp_path / "index"))
        assert day.count() == 1 - n


def test_a_stopped_write_leaves_the_old_version(spark, tmp_path):
    root = str(tmp_path / "t")
    publish_version(spark.range(3), root)
    spark.range(9).write.parquet(f"{root}/v-stopped")  # written, but never entered in the list
    assert read_versioned(spark, root).count() == 3
    publish_version(spark.range(5).where(F.col("id") > 0), root)
    assert read_versioned(spark, root).count() == 4


def test_a_delivery_is_added_once_and_to_its_own_days(spark, tmp_path):
    held = [record(1, "2018-01-02T10:00:00.000")] * 2 + [record(2, "2018-01-03T10:00:00.000"), record(3, "soon")]
    late = [held[0], record(1, "2018-01-02T10:00:00.000", bib="5"), record(4, "2017-05-05T10:00:00.000"), record(4, "2017-05-05T10:00:00.000"),
            held[3], record(5, None)]
    data = write(tmp_path, checkout_feed=held, feed_updates=late)
    store, rejects = str(tmp_path / "days"), str(tmp_path / "rejects")
    store_all(checkout_feed(spark, data), store, rejects)
    days = lambda: {str(r.event_date): (r.n_delivered, r.n_added, r.n_stored)
                    for r in store_delivery(feed_updates(spark, data), store, rejects).collect()}
    assert days() == {"2018-01-02": (2, 1, 3), "2017-05-05": (2, 1, 1), "None": (2, 1, 2)}
    assert days() == {"2018-01-02": (2, 0, 3), "2017-05-05": (2, 0, 1), "None": (2, 0, 2)}


def test_closest_titles_over_many_blocks(spark, monkeypatch):
    monkeypatch.setattr(comparables, "BLOCK_SETS", 4)
    own = {i: {f"h{i % 7}", f"h{i * i % 11}", "Fiction"} for i in range(40)}
    rows = [(i, ", ".join(sorted(x))) for i, x in own.items()]
    sets = comparables.heading_sets(spark.createDataFrame(rows, "item_bibnum long, item_subjects string"))
    got = comparables.closest_titles(sets.where("item_bibnum < 9"), sets.where("item_bibnum >= 9"), top=3)
    want = [(i, rank, j, len(own[i] & own[j]) / len(own[i] | own[j])) for i in range(9) for rank, j in enumerate(sorted(
        range(9, 40), key=lambda j: (-len(own[i] & own[j]) / len(own[i] | own[j]), j))[:3], 1)]
    assert sorted(map(tuple, got.collect())) == want
    assert comparables.closest_titles(sets.limit(0), sets).count() == 0 == comparables.closest_titles(sets, sets.limit(0)).count()
