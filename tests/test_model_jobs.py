"""Model jobs against brute-force NumPy versions computed from an independent SQL cohort."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from lendcast.ml.uncertainty import r2_intervals
from lendcast.plans import model_jobs, stream_jobs
from lendcast.plans import sql_definitions as R
from tests.compare import duck_rows


def cohort_sql(start, end, validated=True, before=None):
    where = "event_datetime IS NOT NULL" + (f" AND event_datetime < TIMESTAMP '{before}'" if before else "")
    valid = R.VALID if validated else "TRUE"
    return ("WITH " + R.events_cte() + ",\n" + R.latest_cte("ev", "lat", where) +
            f",\nloaded AS (SELECT * FROM lat WHERE {valid}),\n" + R.catalog_cte("loaded") +
            f"\nSELECT {R.KEY}, first_checkout, first_6mo_checkouts FROM cat "
            f"WHERE first_checkout > TIMESTAMP '{start}' AND first_checkout < TIMESTAMP '{end}'")


def cohort(data_dir, start="2005-04-12", end="2006-04-12", validated=True):
    return duck_rows(data_dir, cohort_sql(start, end, validated))


def ridge(rows, alpha=1e-4):
    types = sorted({r[1] for r in rows if r[1] is not None})
    colls = sorted({r[2] for r in rows if r[2] is not None})
    names = [f"item_type={t}" for t in types] + [f"item_collection={c}" for c in colls]
    x = np.array([[r[1] == t for t in types] + [r[2] == c for c in colls] for r in rows], float)
    y = np.array([r[6] for r in rows], float)
    xc, yc = x - x.mean(0), y - y.mean()
    w = np.linalg.lstsq(xc.T @ xc / len(y) + alpha * np.eye(len(names)), xc.T @ yc / len(y), rcond=None)[0]
    out = dict(zip(names, w))
    out["intercept"] = y.mean() - x.mean(0) @ w
    return out


def predict(weights, t, c):
    return weights["intercept"] + weights.get(f"item_type={t}", 0.0) + weights.get(f"item_collection={c}", 0.0)


def held(b, seed=42, k=10):
    import hashlib
    return b is not None and int(hashlib.md5(f"{seed}:{b}".encode()).hexdigest()[:8], 16) % k == 0


def fold(b, k=5):
    import hashlib
    return 0 if b is None else int(hashlib.md5(f"42:{b}".encode()).hexdigest()[:8], 16) % k


def r2(y, p):
    y, p = np.asarray(y, float), np.asarray(p, float)
    sst = ((y - y.mean()) ** 2).sum()
    return None if len(y) == 0 or sst == 0 else 1 - ((y - p) ** 2).sum() / sst


@pytest.fixture(scope="module")
def data(small_dir):
    return small_dir


def test_ridge_fit(spark, data):
    want = ridge(cohort(data))
    got = {r["feature"]: r["weight"] for r in model_jobs.ridge_fit(spark, data).collect()}
    assert set(got) == set(want)
    assert all(math.isclose(got[k], want[k], abs_tol=1e-7) for k in want)


def test_train_and_predict(spark, data):
    want = ridge(cohort(data, end="2005-06-02", validated=True))
    got = {r["feature"]: r["weight"] for r in model_jobs.train_demand_model(spark, data).collect()}
    assert set(got) == set(want)
    assert all(math.isclose(got[k], want[k], abs_tol=1e-6) for k in want)
    releases = {r[0]: (r[1], r[2]) for r in duck_rows(data, "SELECT DISTINCT item_bibnum, item_type, item_collection FROM new_releases")}
    pred = {r["item_bibnum"]: r["predicted_checkouts"] for r in model_jobs.predict_new_releases(spark, data).collect()}
    assert set(pred) == set(releases)
    assert all(math.isclose(pred[b], predict(want, *releases[b]), abs_tol=1e-6) for b in pred)
    streamed = {r["item_bibnum"]: r["predicted_checkouts"] for r in stream_jobs.stream_predict_releases(spark, data).collect()}
    assert streamed.keys() == pred.keys() and all(math.isclose(streamed[b], pred[b], abs_tol=1e-9) for b in pred)


def test_holdout_r2(spark, data):
    rows = cohort(data)
    train = [r for r in rows if not held(r[0])]
    test = [r for r in rows if held(r[0])]
    w = ridge(train)
    want = r2([r[6] for r in test], [predict(w, r[1], r[2]) for r in test])
    got = model_jobs.holdout_r2(spark, data).collect()[0]
    assert (got["n_train"], got["n_test"]) == (len(train), len(test))
    assert (got["r2"] is None and want is None) or math.isclose(got["r2"], want, abs_tol=1e-6)


def test_alpha_search(spark, data):
    rows = cohort(data)
    want = {}
    for alpha in model_jobs.ALPHAS:
        scores = []
        for f in range(5):
            tr = [r for r in rows if fold(r[0]) != f]
            te = [r for r in rows if fold(r[0]) == f]
            if not te or not tr:
                continue
            s = r2([r[6] for r in te], [predict(ridge(tr, alpha), r[1], r[2]) for r in te])
            if s is not None:
                scores.append(s)
        want[alpha] = np.mean(scores) if scores else None
    got = {r["alpha"]: (r["r2_mean"], r["best"]) for r in model_jobs.ridge_alpha_search(spark, data).collect()}
    for a, v in want.items():
        assert (v is None and got[a][0] is None) or math.isclose(got[a][0], v, abs_tol=1e-6)
    best = max((a for a in want if want[a] is not None), key=lambda a: (want[a], -a))
    assert [a for a, (_, b) in got.items() if b] == [best]


def pa_brute(rows, shards, vocab_rows=None):
    vocab_rows = vocab_rows or rows
    types = sorted({r[1] for r in vocab_rows if r[1] is not None})
    colls = sorted({r[2] for r in vocab_rows if r[2] is not None})
    names = [f"item_type={t}" for t in types] + [f"item_collection={c}" for c in colls] + ["intercept"]
    index = {n: i for i, n in enumerate(names)}

    def key(r):
        return tuple((v is not None, v) for v in (r[5], r[0], r[1], r[2], r[3], r[4]))

    results = []
    for s in range(shards):
        part = sorted([r for r in rows if (0 if r[0] is None else r[0] % shards) == s], key=key)
        if not part:
            continue
        w = np.zeros(len(names))
        for r in part:
            active = [index[n] for n in (f"item_type={r[1]}", f"item_collection={r[2]}") if n in index] + [len(names) - 1]
            diff = r[6] - w[active].sum()
            loss = abs(diff) - 0.1
            if loss > 0:
                w[active] += np.sign(diff) * min(1.0, loss / len(active))
        results.append((len(part), w))
    total = sum(n for n, _ in results)
    return dict(zip(names, sum(n * w for n, w in results) / total))


def test_passive_aggressive_in_shards(spark, data):
    want = pa_brute(cohort(data), 8)
    got = {r["feature"]: r["weight"] for r in model_jobs.passive_aggressive_fit(spark, data).collect()}
    assert set(got) == set(want)
    assert all(math.isclose(got[k], want[k], abs_tol=1e-9) for k in want)


@pytest.fixture
def hand_made(spark, tmp_path):
    """A made-up feed of a few titles: one type is too long, and a corrected record replaces another type."""
    when = lambda day: f"2005-05-{day:02}T10:00:00.000"
    rows = [(f"id{i}", "2005", str(100 + i % 7), "c", "adbk" if i % 2 else "jdvd", "fic", "x", f"t{i % 7}", "s", when(1 + i % 28))
            for i in range(60)]
    rows += [("long", "2005", "900", "c", "a type of 20 letters", "fic", "x", "t", "s", when(3)),
             ("fixed", "2005", "901", "c", "oldtype", "fic", "x", "t", "s", when(4)),
             ("fixed", "2005", "901", "c", "adbk", "fic", "x", "t", "s", when(4))]
    columns = ["id", "checkoutyear", "bibnumber", "itembarcode", "itemtype", "collection", "callnumber", "itemtitle", "subjects",
               "checkoutdatetime"]
    spark.createDataFrame(rows, columns).coalesce(1).write.parquet(str(tmp_path / "checkout_feed.parquet"))
    spark.createDataFrame([(1, t, "fic") for t in ("a type of 20 letters",)] + [(2, "oldtype", "fic"), (3, "adbk", "fic")],
                          "item_bibnum long, item_type string, item_collection string") \
        .write.parquet(str(tmp_path / "new_releases.parquet"))
    return str(tmp_path)


def test_rejected_and_replaced_records_leave_no_trace(spark, hand_made):
    features = {f"item_type={t}" for t in ("adbk", "jdvd")} | {"item_collection=fic", "intercept"}
    for fit in (model_jobs.ridge_fit, model_jobs.passive_aggressive_fit, model_jobs.incremental_fit_batches):
        assert {r.feature for r in fit(spark, hand_made).collect()} == features
    known = {(r.item_bibnum, r.feature) for r in model_jobs.featurize_new_releases(spark, hand_made).collect()}
    assert known == {(1, "item_collection=fic"), (2, "item_collection=fic"), (3, "item_collection=fic"), (3, "item_type=adbk")}
    counts = model_jobs.holdout_r2(spark, hand_made).first()
    assert counts.n_train + counts.n_test == 15


def test_r2_intervals(spark, data):
    rows = cohort(data, end="2012-01-01")
    train, test = [r for r in rows if not held(r[0])], [r for r in rows if held(r[0])]
    means = lambda rows: sum(r[6] for r in rows) / len(rows)
    linear, passive = ridge(train), pa_brute(train, 8)
    y = np.array([r[6] for r in test], float)
    models = {
        "mean": [means(train)] * len(test),
        "category": [means([t for t in train if t[1:3] == r[1:3]] or train) for r in test],
        "ridge": [predict(linear, r[1], r[2]) for r in test],
        "passive_aggressive": [predict(passive, r[1], r[2]) for r in test]}
    got = {r.model: r for r in model_jobs.model_r2_intervals(spark, data, end="2012-01-01").collect()}
    assert got.keys() == models.keys()
    for model, p in models.items():
        assert math.isclose(got[model].r2, r2(y, p), abs_tol=1e-6)


def test_intervals_hold_the_stated_share_of_resamples(spark):
    draw = np.random.default_rng(2)
    y = np.round(draw.exponential(5, 40))
    models = {"ridge": y + draw.normal(0, 3, 40), "other": y + draw.normal(0, 3.2, 40)}
    rows = spark.createDataFrame([(i, float(a), float(b), float(c)) for i, (a, b, c) in enumerate(zip(y, *models.values()))],
                                 "id long, label double, ridge double, other double")
    got = {r.model: r for r in r2_intervals(rows, ["ridge", "other"], ["id"], "ridge").collect()}
    picks = draw.integers(0, 40, (40_000, 40))
    spread = ((y[picks] - y[picks].mean(axis=1, keepdims=True)) ** 2).sum(axis=1)
    true = {m: 1 - ((y - p)[picks] ** 2).sum(axis=1) / spread for m, p in models.items()}
    for model, values in true.items():
        assert abs((values < got[model].r2_low).mean() - 0.025) < 0.015 and abs((values < got[model].r2_high).mean() - 0.975) < 0.015
        assert abs((values > true["ridge"]).mean() - got[model].share_above_ridge) < 0.03
    assert r2_intervals(rows.withColumn("label", F.lit(1.0)), ["ridge"], ["id"], "ridge").first().r2 is None
    assert r2_intervals(rows.limit(0), ["ridge"], ["id"], "ridge").first().r2 is None


def test_batches_resume_from_saved_weights(spark, data, tmp_path):
    run = lambda **given: sorted(map(tuple, model_jobs.incremental_fit_batches(spark, data, **given).collect()))
    whole, rows, want = run(out_dir=str(tmp_path)), cohort(data), {}
    names = sorted({name for _, name, _ in whole})
    months = sorted({(r[5].year, r[5].month) for r in rows})
    assert len(whole) == len(names) * len(months)
    weights = dict.fromkeys(names, 0.0)
    for batch, month in enumerate(months):
        part = [r for r in rows if (r[5].year, r[5].month) == month]
        for r in sorted(part, key=lambda r: tuple((v is not None, v) for v in (r[5], *r[:5]))):
            active = [n for n in (f"item_type={r[1]}", f"item_collection={r[2]}", "intercept") if n in weights]
            miss = r[6] - sum(weights[n] for n in active)
            if abs(miss) > 0.1:
                for n in active:
                    weights[n] += math.copysign(min(1.0, (abs(miss) - 0.1) / len(active)), miss)
        want |= {(batch, n): w for n, w in weights.items()}
    assert all(math.isclose(w, want[batch, n], abs_tol=1e-9) for batch, n, w in whole)
    assert run(out_dir=str(tmp_path)) == whole


def test_ranking_and_backtest(spark, data):
    w = ridge(cohort(data, end="2018-10-01", validated=False))
    releases = duck_rows(data, "SELECT DISTINCT item_bibnum, item_type, item_collection FROM new_releases")
    by_coll = {}
    for b, t, c in releases:
        by_coll.setdefault(c, []).append((-predict(w, t, c), b))
    want = {(c, i + 1): b for c, items in by_coll.items() for i, (_, b) in enumerate(sorted(items)[:5])}
    got = {(r["item_collection"], r["collection_rank"]): r["item_bibnum"]
           for r in model_jobs.new_release_demand_ranking(spark, data).collect()}
    assert got == want
    bt = model_jobs.forecast_backtest(spark, data).collect()
    train = duck_rows(data, cohort_sql("1900-01-01", "2100-01-01", validated=False, before="2016-01-01 00:00:00").replace(
        "WHERE first_checkout >", "WHERE first_checkout + INTERVAL 6 MONTH <= TIMESTAMP '2016-01-01' AND first_checkout >"))
    wb = ridge(train)
    assert all(math.isclose(r["predicted"], predict(wb, r["item_type"], r["item_collection"]), abs_tol=1e-6) for r in bt)


def test_dummies_equal_one_hot(spark, data):
    wide = model_jobs.dummy_columns(spark, data).collect()
    names = [c for c in model_jobs.dummy_columns(spark, data).columns if "=" in c]
    for r in wide:
        on = {n.split("#")[0] for n in names if r[n] == 1}
        want = {f"item_type={r['item_type']}", f"item_collection={r['item_collection']}"} & {n.split("#")[0] for n in names}
        assert on == want


def test_copies_to_buy_follows_its_rule(spark, data):
    from lendcast.plans import purchase_jobs
    rows = purchase_jobs.copies_to_buy(spark, data).collect()
    assert len(rows) == len(duck_rows(data, "SELECT DISTINCT item_bibnum FROM new_releases"))
    turnover = purchase_jobs.title_copy_turnover(spark, data).collect()
    rates = {r["n_checkouts"] / r["n_copies"] for r in turnover}
    for r in rows:
        assert r["checkouts_per_copy"] in rates
        assert r["suggested_copies"] == max(1, math.ceil(r["predicted_checkouts"] / r["checkouts_per_copy"]))


def test_retraining_publishes_the_better_model(spark, data, tmp_path):
    both = ("WITH " + R.events_cte() + ",\n" + R.events_cte("feed_updates", "up", 1) + ",\nb AS (FROM ev UNION ALL FROM up),\n"
            + R.latest_cte("SOURCE", "lat", "event_datetime IS NOT NULL") + f",\nloaded AS (SELECT * FROM lat WHERE {R.VALID}),\n"
            + R.catalog_cte("loaded") + f"\nSELECT {R.KEY}, first_checkout, first_6mo_checkouts FROM cat "
            "WHERE first_checkout > TIMESTAMP '2005-04-12' AND first_checkout + INTERVAL 6 MONTH <= TIMESTAMP 'CUT'")
    current, candidate = (duck_rows(data, both.replace("SOURCE", source).replace("CUT", cut))
                          for source, cut in (("ev", "2019-04-01"), ("b", "2019-05-01")))
    test = [r for r in candidate if held(r[0])]
    want = []
    for rows in (current, candidate):
        train = [r for r in rows if not held(r[0])]
        weights = ridge(train)
        want.append((len(train), r2([r[6] for r in test], [predict(weights, r[1], r[2]) for r in test])))
    got = model_jobs.retrain_demand_model(spark, data, str(tmp_path)).collect()
    assert [(r.model, r.n_train, r.published) for r in got] == [
        ("current", want[0][0], want[1][1] <= want[0][1]), ("candidate", want[1][0], want[1][1] > want[0][1])]
    assert all(math.isclose(r.r2, w[1], abs_tol=1e-6) for r, w in zip(got, want))
    again = model_jobs.retrain_demand_model(spark, data, str(tmp_path)).collect()
    assert [r.published for r in again] == [True, False]  # nothing new was delivered


def test_any_encoder_and_regressor_can_be_supplied(spark, data, tmp_path):
    from pyspark.ml.feature import RFormula
    from pyspark.ml.regression import DecisionTreeRegressor
    encoder = RFormula(formula="label ~ item_type + item_collection", handleInvalid="keep", labelCol="_label")
    run = lambda **given: model_jobs.fit_supplied_model(spark, data, catalog_dir=str(tmp_path / "catalog"), **given).collect()
    default, tree = run(), run(encoder=encoder, regressor=DecisionTreeRegressor(labelCol="label"))
    assert {r.item_bibnum for r in tree} == {r.item_bibnum for r in default} and all(r.predicted is not None for r in tree)
