"""Typing of raw text, tokens, TF-IDF, call classes and the tab-separated round trip."""

import math

from lendcast.functions.parse import checkout_time, digits_to_long
from lendcast.sources import tsv
from lendcast.sources.tsv import read_tsv, write_tsv


def test_checkout_time(spark):
    rows = [("2019-08-31T12:00:00.000",), ("2011-13-45T25:61:00.000",), ("0000-00-00T00:00:00.000",),
            ("unknown",), ("",), (None,), ("2019-02-29T00:00:00.000",), (" 2019-03-10T02:30:00.123",),
            ("2019-03-10T02:30:00.123",)]
    got = [r[0] for r in spark.createDataFrame(rows, "s string").select(checkout_time("s")).collect()]
    assert [g is not None for g in got] == [True, False, False, False, False, False, False, False, True]
    assert got[8].microsecond == 123000


def test_digits(spark):
    rows = [(" 42 ",), ("12x",), ("1.0",), ("",), ("n/a",), ("99999999999999999999",), (None,)]
    got = [r[0] for r in spark.createDataFrame(rows, "s string").select(digits_to_long("s")).collect()]
    assert got == [42, None, None, None, None, None, None]


def test_tsv_round_trip_of_awkward_text(spark, tmp_path):
    # Made-up values exercising every character the loader must survive.
    rows = [("a\tb", "x"), ('q"uote', "back\\slash"), ("new\nline", "  edge  "), ("", None), ("None", "ü")]
    df = spark.createDataFrame(rows, "a string, b string")
    write_tsv(df, str(tmp_path / "t"))
    back = sorted(map(tuple, read_tsv(spark, str(tmp_path / "t"), df.schema).collect()), key=str)
    want = sorted([r if r[0] != "None" else (None, r[1]) for r in rows], key=str)
    assert back == want


def test_landed_json_keeps_every_record(spark, tmp_path):
    from lendcast.operators.checkouts import shape_events
    from lendcast.sources.feed import read_feed_json
    # Made-up landed records: a quoted number, a missing field, an unreadable title number.
    (tmp_path / "day.json").write_text(
        '{"id": "a1", "bibnumber": "1", "checkoutdatetime": "2019-01-01T10:00:00.000"}\n'
        '{"id": "a2", "bibnumber": "x", "subjects": "Maps", "checkoutdatetime": "2019-01-01T11:00:00.000"}\n')
    rows = {r["event_id"]: r for r in shape_events(read_feed_json(spark, str(tmp_path / "day.json"))).collect()}
    assert rows["a1"]["item_bibnum"] == 1 and rows["a1"]["item_subjects"] is None
    assert rows["a2"]["item_bibnum"] is None and rows["a2"]["item_subjects"] == "Maps"


def test_large_tsv_tables_are_read_by_several_tasks(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(tsv, "RECORDS_PER_FILE", 10)
    rows = spark.range(35).coalesce(1)
    write_tsv(rows, str(tmp_path / "t"))
    assert len(list((tmp_path / "t").glob("part-*"))) == 4
    assert sorted(r.id for r in read_tsv(spark, str(tmp_path / "t"), rows.schema).collect()) == list(range(35))
