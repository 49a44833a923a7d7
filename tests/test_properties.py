"""Properties: bounds between catalog variants, partition independence, parsing against Python."""

import datetime as dt

from hypothesis import given, settings
from hypothesis import strategies as st

from lendcast.functions.parse import checkout_time, digits_to_long
from lendcast.ml.split import held_out
from lendcast.operators.catalog import CATALOG_KEY, catalog
from lendcast.plans.common import events


def test_six_month_count_never_exceeds_lifetime(spark, odd_dir):
    ev = events(spark, odd_dir)

    def by_key(df, label):
        return {tuple(r[c] for c in CATALOG_KEY): r[label] for r in df.collect()}

    six = by_key(catalog(ev, dedup=True), "first_6mo_checkouts")
    life = by_key(catalog(ev, months=None, label="life", dedup=True), "life")
    records = by_key(catalog(ev, distinct_times=False, dedup=True), "first_6mo_checkouts")
    assert six.keys() == life.keys() == records.keys()
    assert all(six[k] <= life[k] and six[k] <= records[k] for k in six)


def test_split_does_not_depend_on_partitioning(spark):
    df = spark.range(0, 5000).withColumnRenamed("id", "item_bibnum")
    a = {r[0] for r in df.repartition(1).where(held_out("item_bibnum")).collect()}
    b = {r[0] for r in df.repartition(13).where(held_out("item_bibnum")).collect()}
    assert a == b and 400 < len(a) < 600


def _python_time(s):
    if s is None or len(s) != 23 or s[10] != "T" or s[19] != "." or not s[20:].isdigit():
        return None
    try:
        if not (s[:4].isdigit() and s[5:7].isdigit() and s[8:10].isdigit() and s[11:13].isdigit()
                and s[14:16].isdigit() and s[17:19].isdigit()) or s[4] != "-" or s[7] != "-" \
                or s[13] != ":" or s[16] != ":":
            return None
        return dt.datetime.strptime(s, "%Y-%m-%dT%H:%M:%S.%f")
    except ValueError:
        return None


digit = st.sampled_from("0123456789")
times = st.builds(
    lambda y, m, d, h, mi, s, ms, sep: f"{y:04d}-{m:02d}-{d:02d}{sep}{h:02d}:{mi:02d}:{s:02d}.{ms:03d}",
    st.integers(1, 9999), st.integers(0, 13), st.integers(0, 32), st.integers(0, 25),
    st.integers(0, 61), st.integers(0, 61), st.integers(0, 999), st.sampled_from(["T", "T", " "]))
texts = st.one_of(times, st.text(max_size=25), st.none())


@settings(max_examples=3, deadline=None)
@given(st.lists(texts, min_size=200, max_size=200), st.lists(st.one_of(st.text(max_size=6), st.none()), min_size=50, max_size=50))
def test_parsing_matches_python(spark, values, numbers):
    got = [r[0] for r in spark.createDataFrame([(v,) for v in values], "s string").select(checkout_time("s")).collect()]
    assert got == [_python_time(v) for v in values]
    want = [int(n.strip(" ")) if n is not None and n.strip(" ").isascii() and n.strip(" ").isdigit()
            and int(n.strip(" ")) < 2 ** 63 else None for n in numbers]
    got = [r[0] for r in spark.createDataFrame([(n,) for n in numbers], "s string").select(digits_to_long("s")).collect()]
    assert got == want
