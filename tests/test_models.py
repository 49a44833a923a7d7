"""Ridge against its closed form, PA-I against the sequential rule, and R^2."""

import numpy as np
import pytest

from lendcast.ml import linear, passive_aggressive as pa

# A planted additive signal: label = type effect + collection effect.
PLANTED = [("book", "adult", 2.0), ("book", "teen", 3.0), ("dvd", "adult", 5.0), ("dvd", "teen", 6.0)]
SCHEMA = "item_bibnum long, item_type string, item_collection string, label double, first_checkout timestamp_ntz, " \
         "item_title string, item_subjects string"


@pytest.fixture(scope="module")
def planted(spark):
    import datetime as dt
    rows = [(i, t, c, y, dt.datetime(2005, 5, 1 + i), None, None) for i, (t, c, y) in enumerate(PLANTED)]
    return spark.createDataFrame(rows, SCHEMA)


def test_ridge_matches_closed_form(spark, planted):
    w = {r["feature"]: r["weight"] for r in linear.fit_ridge(planted, 1e-4).collect()}
    pred = {r["item_bibnum"]: r["prediction"] for r in
            linear.score(planted, linear.fit_ridge(planted, 1e-4), keep=["item_bibnum", "item_type", "item_collection"]).collect()}
    assert [round(pred[i], 4) for i in range(4)] == [2.0004, 3.0002, 4.9998, 5.9996]
    x = np.array([[1, 0, 1, 0], [1, 0, 0, 1], [0, 1, 1, 0], [0, 1, 0, 1]], float)
    y = np.array([2, 3, 5, 6], float)
    xc, yc = x - x.mean(0), y - y.mean()
    beta = np.linalg.solve(xc.T @ xc / 4 + 1e-4 * np.eye(4), xc.T @ yc / 4)
    names = ["item_type=book", "item_type=dvd", "item_collection=adult", "item_collection=teen"]
    assert np.allclose([w[n] for n in names], beta, atol=1e-10)
    assert np.isclose(w["intercept"], y.mean() - x.mean(0) @ beta)


def test_unseen_categories_score_the_intercept(spark, planted):
    weights = linear.fit_ridge(planted, 1e-4)
    unseen = spark.createDataFrame([(9, "map", None)], "item_bibnum long, item_type string, item_collection string")
    got = linear.score(unseen, weights, keep=["item_bibnum", "item_type", "item_collection"]).collect()[0]["prediction"]
    assert np.isclose(got, 4.0)


def test_one_shard_pa_is_the_sequential_rule(spark, planted):
    vocab = {"item_type": ["book", "dvd"], "item_collection": ["adult", "teen"]}
    got = pa.fit(planted, vocab, shards=1, passes=1)
    w = np.zeros(5)
    for t, c, y in PLANTED:
        x = np.array([t == "book", t == "dvd", c == "adult", c == "teen", 1.0], float)
        diff = y - w @ x
        loss = max(0.0, abs(diff) - 0.1)
        w += np.sign(diff) * min(1.0, loss / (x @ x)) * x
    assert np.allclose(got, w)


def test_pa_does_not_depend_on_partitioning(spark, planted):
    vocab = {"item_type": ["book", "dvd"], "item_collection": ["adult", "teen"]}
    a = pa.fit(planted.repartition(1), vocab, shards=2)
    b = pa.fit(planted.repartition(7), vocab, shards=2)
    assert np.allclose(a, b)


def test_r2(spark):
    df = spark.createDataFrame([(1.0, 1.5), (2.0, 2.0), (3.0, 2.5), (4.0, 4.0)], "label double, prediction double")
    assert np.isclose(linear.r2(df).collect()[0]["r2"], 0.9)
    flat = spark.createDataFrame([(1.0, 1.5), (1.0, 2.0)], "label double, prediction double")
    assert linear.r2(flat).collect()[0]["r2"] is None
