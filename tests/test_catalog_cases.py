"""Hand-built checkouts covering the catalog's boundaries, nulls and late events."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from lendcast.operators.catalog import catalog, catalog_by_title, distinct_checkouts, finished_by
from lendcast.operators import checkouts
from lendcast.operators.checkouts import last_records, latest_per_id

T = dt.datetime
ROWS = [
    ("e01", T(2019, 1, 31, 10), 1, "acbk", "nanf", "Tide Atlas", "Oceans, Maps"),
    ("e02", T(2019, 1, 31, 10), 1, "acbk", "nanf", "Tide Atlas", "Oceans, Maps"),
    ("e03", T(2019, 7, 31, 9, 59, 59), 1, "acbk", "nanf", "Tide Atlas", "Oceans, Maps"),
    ("e04", T(2019, 7, 31, 10), 1, "acbk", "nanf", "Tide Atlas", "Oceans, Maps"),
    ("e05", T(2020, 1, 1, 8), 1, "acbk", "nanf", "Tide Atlas", "Oceans, Maps"),
    ("e06", T(2019, 9, 1, 9), 1, "acbk", "canf", "Tide Atlas", "Oceans, Maps"),
    ("e07", T(2019, 8, 31, 12), 2, "acdvd", "nadvd", None, None),
    ("e08", T(2020, 2, 29, 11, 59, 59), 2, "acdvd", "nadvd", None, None),
    ("e09", T(2020, 2, 29, 12), 2, "acdvd", "nadvd", None, None),
    ("e10", None, 3, "acbk", "nanf", "No Date", "Misc"),
    ("e11", T(2019, 3, 1), None, "acbk", "nanf", "No Key", "Misc"),
]
SCHEMA = ("event_id string, event_datetime timestamp_ntz, item_bibnum bigint, item_type string, "
          "item_collection string, item_title string, item_subjects string")


@pytest.fixture(scope="module")
def events(spark):
    return spark.createDataFrame(ROWS, SCHEMA)


def _by(df, label):
    return {(r["item_bibnum"], r["item_collection"]): (r["first_checkout"], r[label]) for r in df.collect()}


def test_six_month_distinct_times(events):
    got = _by(catalog(events), "first_6mo_checkouts")
    assert got == {
        (1, "nanf"): (T(2019, 1, 31, 10), 2),
        (1, "canf"): (T(2019, 9, 1, 9), 1),
        (2, "nadvd"): (T(2019, 8, 31, 12), 2),
        (None, "nanf"): (T(2019, 3, 1), 0),
    }


def test_lifetime_and_event_counts(events):
    assert {k: v[1] for k, v in _by(catalog(events, months=None, label="n"), "n").items()} == {
        (1, "nanf"): 4, (1, "canf"): 1, (2, "nadvd"): 3, (None, "nanf"): 0}
    assert {k: v[1] for k, v in _by(catalog(events, distinct_times=False), "first_6mo_checkouts").items()} == {
        (1, "nanf"): 3, (1, "canf"): 1, (2, "nadvd"): 2, (None, "nanf"): 0}


def test_distinct_checkouts_and_by_title(events):
    assert distinct_checkouts(events).count() == 9
    row = [r for r in catalog_by_title(events).collect() if r["item_bibnum"] == 1][0]
    assert (row["item_collection"], row["first_6mo_checkouts"]) == ("nanf", 2)


def test_finished_windows(events):
    done = finished_by(catalog(events), "2019-12-31")
    assert {(r["item_bibnum"], r["item_collection"]) for r in done.collect()} == {(1, "nanf"), (None, "nanf")}


def test_titles_are_matched_by_short_binary_keys(spark, capsys):
    rows = spark.sql("SELECT timestamp_ntz'2018-01-02 10:00:00' AS event_datetime, 1L AS item_bibnum, 'acbk' AS item_type, "
                     "'nanf' AS item_collection, 'Tide Atlas' AS item_title, 'Oceans' AS item_subjects")
    found = catalog(rows)
    assert found.first().first_6mo_checkouts == 1
    found.explain("extended")
    assert "unhex(md5(" in capsys.readouterr().out


def made_up_records(spark):
    """Four partitions of records, some of which repeat an id."""
    rows = [(f"id{i % 90}" if i % 10 else None, i, i) for i in range(100)]
    return spark.createDataFrame(rows, "event_id string, _row long, value long").repartitionByRange(4, "_row").cache()


def test_only_records_of_repeated_ids_are_moved(spark):
    records = made_up_records(spark).withColumn("before", F.spark_partition_id())
    found = last_records(records).withColumn("after", F.spark_partition_id()).collect()
    assert {(r.event_id, r.value) for r in found} == {(r.event_id, r.value) for r in latest_per_id(records).collect()}
    assert all(r.before == r.after for r in found if 10 <= r.value < 90)
    assert sum(r.event_id is None for r in last_records(records, keep_null_ids=True).collect()) == 10


@pytest.mark.parametrize("most_sent", [0, 1000])
def test_splitting_by_ids_loses_no_record(spark, monkeypatch, most_sent):
    monkeypatch.setattr(checkouts, "MOST_SENT_HASHES", most_sent)
    records = made_up_records(spark)
    ids = spark.createDataFrame([("id3",), ("id44",), ("new",)], "event_id string")
    inside, others = checkouts.split_by_ids(records, ids)
    assert sorted(r.value for r in inside.collect()) == [3, 44, 93]
    assert sorted(r.value for r in others.collect()) == [i for i in range(100) if i not in (3, 44, 93)]
    assert {r.value for r in last_records(records).collect()} == {r.value for r in latest_per_id(records).collect()}
