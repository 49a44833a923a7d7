"""Jobs that encode titles, fit and compare demand models, and predict for new releases."""

from __future__ import annotations

import numpy as np
from pyspark.ml import Estimator, Pipeline, PipelineModel, Transformer
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lendcast.functions.parse import plus_months
from lendcast.ml import linear, passive_aggressive as pa
from lendcast.ml.category_mean import CategoryMean, type_and_collection
from lendcast.ml.encoding import CATEGORICALS, categories_of, dummies, dummy_names, one_hot_long, vocabulary
from lendcast.ml.pipeline_model import fit_demand_model, model_weights
from lendcast.ml.split import fold, held_out
from lendcast.ml.uncertainty import r2_intervals
from lendcast.operators.catalog import CATALOG_KEY, catalog, cohort, finished_by, with_label
from lendcast.operators.checkouts import readable
from lendcast.plans import sql_definitions as R
from lendcast.plans.catalog_jobs import build_catalog_table, loaded_catalog
from lendcast.plans.common import COHORT_END, COHORT_START, FIT_END, HISTORY_END, events, table
from lendcast.plans.update_jobs import refresh_feature_tables
from lendcast.session import new_work_dir, reuse
from lendcast.sources.tables import exists, materialize, publish_version, read_versioned

ALPHAS = [0.0001, 0.001, 0.01, 0.1, 1.0]


def catalog_rows(spark: SparkSession, data_dir: str, validated: bool = False, dedup: bool = True,
                 before: str | None = None) -> DataFrame:
    """The six-month catalog with ``label``.

    ``dedup`` keeps the last record per id; ``validated`` also applies the
    checkout table's rules; ``before`` keeps only checkouts before that time.
    """
    ev = readable(events(spark, data_dir, end=before))
    return with_label(catalog(ev, dedup=dedup, rules=validated))


def training_rows(spark: SparkSession, data_dir: str, start: str, end: str, validated: bool = True) -> DataFrame:
    """Catalog rows first checked out strictly between ``start`` and ``end``.

    The cohort is computed once: fits pass over it several times.
    """
    return reuse(cohort(catalog_rows(spark, data_dir, validated), start, end))


def category_vocabulary(spark: SparkSession, data_dir: str, start: str = COHORT_START, end: str = FIT_END) -> DataFrame:
    """The type and collection vocabulary of the training titles, with counts and slots."""
    return vocabulary(training_rows(spark, data_dir, start, end, validated=False))


_CAT = "WITH " + R.events_cte() + ",\n" + R.latest_cte("ev", "lat", "event_datetime IS NOT NULL") + ",\n" + \
    R.catalog_cte("lat")
_COHORT = "coh AS (SELECT * FROM cat WHERE first_checkout > TIMESTAMP '2005-04-12' AND first_checkout < TIMESTAMP '2006-04-12')"
_VOCAB = """voc AS (
  SELECT 'item_type' AS source_column, item_type AS category, count(*) AS n_titles FROM coh WHERE item_type IS NOT NULL GROUP BY 2
  UNION ALL
  SELECT 'item_collection', item_collection, count(*) FROM coh WHERE item_collection IS NOT NULL GROUP BY 2
)"""

CATEGORY_VOCABULARY_SQL = _CAT + f",\n{_COHORT},\n{_VOCAB}\n" + \
    "SELECT *, row_number() OVER (PARTITION BY source_column ORDER BY category COLLATE C) - 1 AS slot FROM voc"


def one_hot_encoding(spark: SparkSession, data_dir: str, start: str = COHORT_START, end: str = FIT_END) -> DataFrame:
    """Every catalog row's known type and collection as long-form indicator rows."""
    rows = reuse(catalog_rows(spark, data_dir))
    vocab = vocabulary(cohort(rows, start, end))
    return one_hot_long(rows, vocab, keep=CATALOG_KEY)


ONE_HOT_ENCODING_SQL = _CAT + f",\n{_COHORT},\n{_VOCAB}\n" + f"""
SELECT {R.KEY}, 'item_type=' || item_type AS feature, 1.0 AS feature_value FROM cat
WHERE item_type IN (SELECT category FROM voc WHERE source_column = 'item_type')
UNION ALL
SELECT {R.KEY}, 'item_collection=' || item_collection, 1.0 FROM cat
WHERE item_collection IN (SELECT category FROM voc WHERE source_column = 'item_collection')
"""


def dummy_columns(spark: SparkSession, data_dir: str, start: str = COHORT_START, end: str = FIT_END) -> DataFrame:
    """Training titles with one named 0/1 column per fitted type and collection."""
    rows = training_rows(spark, data_dir, start, end, validated=False)
    cats = categories_of(vocabulary(rows))
    return dummies(rows, cats, keep=[*CATALOG_KEY, "first_checkout", "label"])


def holdout_split(spark: SparkSession, data_dir: str, seed: int = 42) -> DataFrame:
    """Each title number with its reproducible hold-out flag."""
    titles = readable(events(spark, data_dir)).where(F.col("item_bibnum").isNotNull()).select("item_bibnum").distinct()
    return titles.select("item_bibnum", held_out("item_bibnum", seed).alias("held_out"))


HOLDOUT_SPLIT_SQL = "WITH " + R.events_cte() + """
SELECT DISTINCT item_bibnum, ('0x' || substr(md5('42:' || item_bibnum), 1, 8))::BIGINT % 10 = 0 AS held_out
FROM ev WHERE event_datetime IS NOT NULL AND item_bibnum IS NOT NULL
"""


def ridge_fit(spark: SparkSession, data_dir: str, start: str = COHORT_START, end: str = FIT_END,
              alpha: float = 1e-4) -> DataFrame:
    """Ridge weights of one-hot type and collection predicting six-month checkouts."""
    return linear.fit_ridge(training_rows(spark, data_dir, start, end), alpha)


def passive_aggressive_fit(spark: SparkSession, data_dir: str, start: str = COHORT_START, end: str = FIT_END,
                           shards: int = 8, passes: int = 1) -> DataFrame:
    """PA-I weights fitted in parallel shards with parameter mixing."""
    rows = training_rows(spark, data_dir, start, end)
    vocab = categories_of(vocabulary(rows))
    return pa.weights_frame(spark, vocab, pa.fit(rows, vocab, shards=shards, passes=passes))


def incremental_fit_batches(spark: SparkSession, data_dir: str, start: str = COHORT_START, end: str = FIT_END,
                            out_dir: str | None = None) -> DataFrame:
    """Train PA-I batch by batch (one batch per month of first checkout), resuming from saved weights.

    ``out_dir`` keeps the weights after each batch in a folder of their own, so a stop never
    loses the ones before. Batches that were applied are skipped, and the result lists the
    weights after every batch, also those of earlier runs.
    """
    work = out_dir or new_work_dir(spark, "incremental")
    rows = training_rows(spark, data_dir, start, end).withColumn(
        "_month", F.trunc(F.to_date("first_checkout"), "month"))
    rows = materialize(rows, f"{work}/rows")
    vocab = categories_of(vocabulary(rows))
    saved = f"{work}/weights"
    if not exists(spark, f"{saved}/start"):
        pa.weights_frame(spark, vocab, np.zeros(len(pa.feature_names(vocab)))).withColumn("batch_id", F.lit(-1).cast("long")) \
            .write.parquet(f"{saved}/start")
    read = lambda: spark.read.option("recursiveFileLookup", "true").parquet(saved)
    last, w = read().agg(F.max("batch_id")).first()[0], None
    months = [r["_month"] for r in rows.select("_month").distinct().orderBy("_month").collect()]
    for batch_id, month in enumerate(months):
        if batch_id <= last:
            continue
        if w is None:
            before = dict(read().where(F.col("batch_id") == last).select("feature", "weight").collect())
            w = np.array([before[name] for name in pa.feature_names(vocab)])
        w = pa.fit(rows.where(F.col("_month") == F.lit(month)), vocab, shards=1, passes=1, start=w)
        pa.weights_frame(spark, vocab, w).withColumn("batch_id", F.lit(batch_id).cast("long")) \
            .write.mode("overwrite").parquet(f"{saved}/{batch_id}")
    return read().where("batch_id >= 0").select("batch_id", "feature", "weight")


def holdout_r2(spark: SparkSession, data_dir: str, start: str = COHORT_START, end: str = FIT_END,
               alpha: float = 1e-4) -> DataFrame:
    """Fit ridge on training titles and report R^2 on held-out titles."""
    rows = training_rows(spark, data_dir, start, end).withColumn("_test", held_out("item_bibnum"))
    train, test = rows.where(~F.col("_test")), rows.where(F.col("_test"))
    weights = linear.fit_ridge(train, alpha)
    pred = linear.score(test.select(*CATALOG_KEY, "label"), weights, keep=[*CATALOG_KEY, "label"])
    scored = linear.r2(pred)
    return scored.select(train.agg(F.count(F.lit(1))).scalar().alias("n_train"),
                         F.col("n").alias("n_test"), "r2")


def model_r2_intervals(spark: SparkSession, data_dir: str, start: str = COHORT_START, end: str = FIT_END) -> DataFrame:
    """The held-out R² of four demand models with its 95 % interval, and how often each beats the linear one.

    ``mean`` predicts the mean label, ``category`` that of the title's type and collection; ``ridge`` and
    ``passive_aggressive`` are the fitted regressors. All learn from the same titles.
    """
    rows = training_rows(spark, data_dir, start, end).withColumn("_test", held_out("item_bibnum"))
    train, test = rows.where(~F.col("_test")), rows.where("_test").select(*CATALOG_KEY, "label")
    encode = type_and_collection()
    category = CategoryMean().fit(encode.transform(train))
    vocab = categories_of(vocabulary(train))
    pred = category.transform(encode.transform(test)).withColumnRenamed("prediction", "category_mean").drop("category") \
        .withColumn("mean", F.lit(category.overall).cast("double"))
    pred = linear.score(pred, linear.fit_ridge(train), out="ridge")
    pred = linear.score(pred, pa.weights_frame(spark, vocab, pa.fit(train, vocab)), out="passive_aggressive")
    pred = reuse(pred.withColumnRenamed("category_mean", "category"))
    return r2_intervals(pred, ["mean", "category", "ridge", "passive_aggressive"], CATALOG_KEY, "ridge")


def ridge_alpha_search(spark: SparkSession, data_dir: str, start: str = COHORT_START, end: str = FIT_END,
                       alphas: list[float] = ALPHAS, k: int = 5) -> DataFrame:
    """Mean k-fold validation R^2 per ridge penalty; the best penalty is flagged.

    One aggregation gathers label count, sum and sum of squares per (fold,
    type, collection); every fit and every fold's R^2 follow exactly from it.
    """
    rows = training_rows(spark, data_dir, start, end).withColumn("_fold", fold("item_bibnum", k))
    stats = linear.pair_statistics(rows, by=["_fold"])
    results = []
    for alpha in alphas:
        scores = []
        for f in range(k):
            train = [r for r in stats if r["_fold"] != f]
            test = [r for r in stats if r["_fold"] == f]
            w = linear.solve_ridge(train, alpha)
            n = sum(r["_n"] for r in test)
            if n == 0:
                continue
            sy = sum(r["_sy"] for r in test)
            syy = sum(r["_syy"] for r in test)
            sst = syy - sy * sy / n
            sse = 0.0
            for r in test:
                p = w[linear.INTERCEPT] + sum(w.get(f"{c}={r[c]}", 0.0) for c in CATEGORICALS if r[c] is not None)
                sse += r["_syy"] - 2 * p * r["_sy"] + r["_n"] * p * p
            if sst > 1e-12:
                scores.append(1 - sse / sst)
        results.append((alpha, float(np.mean(scores)) if scores else None))
    best = max((r for r in results if r[1] is not None), key=lambda r: (r[1], -r[0]), default=(None, None))[0]
    return spark.createDataFrame([(a, s, a == best) for a, s in results], "alpha double, r2_mean double, best boolean")


def train_demand_model(spark: SparkSession, data_dir: str, start: str = COHORT_START, end: str = COHORT_END,
                       out_dir: str | None = None) -> DataFrame:
    """Fit the demand model on a title cohort, save it as one pipeline, and return its weights."""
    path = out_dir or new_work_dir(spark, "demand_model")
    rows = training_rows(spark, data_dir, start, end)
    fit_demand_model(rows).write().save(path)
    return spark.createDataFrame(model_weights(PipelineModel.load(path)), "feature string, weight double")


def releases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct upcoming titles (identical repeated rows count once)."""
    return table(spark, data_dir, "new_releases").dropDuplicates(["item_bibnum"])


def predict_with(model: PipelineModel, items: DataFrame) -> DataFrame:
    """Apply a saved demand model: (item_bibnum, predicted_checkouts), no rounding or clipping."""
    return model.transform(items).select("item_bibnum", F.col("prediction").alias("predicted_checkouts"))


def predict_new_releases(spark: SparkSession, data_dir: str, model_dir: str | None = None) -> DataFrame:
    """Predicted first-six-month checkouts of each upcoming title from the saved demand model."""
    path = model_dir or new_work_dir(spark, "demand_model")
    train_demand_model(spark, data_dir, out_dir=path)
    return predict_with(PipelineModel.load(path), releases(spark, data_dir))


def featurize_new_releases(spark: SparkSession, data_dir: str, start: str = COHORT_START,
                           end: str = COHORT_END) -> DataFrame:
    """Upcoming titles one-hot encoded by the training vocabulary; unseen values give no row."""
    rows = training_rows(spark, data_dir, start, end)
    return one_hot_long(releases(spark, data_dir), vocabulary(rows), keep=["item_bibnum"])


FEATURIZE_NEW_RELEASES_SQL = R.LOADED_CATALOG + """,
coh AS (SELECT * FROM cat WHERE first_checkout > TIMESTAMP '2005-04-12' AND first_checkout < TIMESTAMP '2005-06-02'),
rel AS (SELECT DISTINCT * FROM new_releases)
SELECT DISTINCT item_bibnum, 'item_type=' || item_type AS feature, 1.0 AS feature_value FROM rel
WHERE item_type IN (SELECT item_type FROM coh)
UNION
SELECT DISTINCT item_bibnum, 'item_collection=' || item_collection, 1.0 FROM rel
WHERE item_collection IN (SELECT item_collection FROM coh)
"""


def forecast_backtest(spark: SparkSession, data_dir: str, cut: str = "2016-01-01 00:00:00") -> DataFrame:
    """Train on titles known before ``cut``; predict titles first seen in the next three months."""
    cut_ts = F.lit(cut).cast("timestamp_ntz")
    train = catalog_rows(spark, data_dir, before=cut).where(plus_months("first_checkout", 6) <= cut_ts)
    weights = linear.fit_ridge(train)
    test = catalog_rows(spark, data_dir).where(
        (F.col("first_checkout") >= cut_ts) & (F.col("first_checkout") < plus_months(cut_ts, 3)))
    pred = linear.score(test.select(*CATALOG_KEY, "label"), weights, keep=[*CATALOG_KEY, "label"])
    return pred.select(*CATALOG_KEY, F.col("label").cast("bigint").alias("actual"),
                       F.col("prediction").alias("predicted"))


def new_release_demand_ranking(spark: SparkSession, data_dir: str, start: str = COHORT_START,
                               end: str = "2018-10-01", top: int = 5) -> DataFrame:
    """Upcoming titles ranked by predicted demand within each collection."""
    weights = linear.fit_ridge(training_rows(spark, data_dir, start, end, validated=False))
    pred = linear.score(releases(spark, data_dir), weights, keep=["item_bibnum", *CATEGORICALS])
    w = Window.partitionBy("item_collection").orderBy(F.col("prediction").desc(), "item_bibnum")
    return (
        pred.withColumn("collection_rank", F.row_number().over(w)).where(F.col("collection_rank") <= top)
        .select("item_collection", "collection_rank", "item_bibnum", F.col("prediction").alias("predicted_checkouts"))
    )


def score_model_grid(spark: SparkSession, data_dir: str, start: str = COHORT_START, end: str = COHORT_END) -> DataFrame:
    """Hold-out R^2 of {onehot, dummy} encoders x {ridge, passive_aggressive} regressors."""
    rows = training_rows(spark, data_dir, start, end).withColumn("_test", held_out("item_bibnum"))
    rows = materialize(rows, new_work_dir(spark, "grid_rows"))
    train, test = rows.where(~F.col("_test")), rows.where(F.col("_test"))
    vocab = categories_of(vocabulary(train))
    keep = [*CATALOG_KEY, "label"]
    out = []
    for encoder in ("onehot", "dummy"):
        enc_train = _via_dummies(train, vocab) if encoder == "dummy" else train
        ridge_w = linear.weights_frame(spark, linear.solve_ridge(linear.pair_statistics(enc_train), 1e-4, vocab=vocab))
        pa_w = pa.weights_frame(spark, vocab, pa.fit(enc_train, vocab, shards=1, passes=1))
        for name, weights in (("ridge", ridge_w), ("passive_aggressive", pa_w)):
            r2 = linear.r2(linear.score(test.select(*keep), weights, keep=keep)).collect()[0]["r2"]
            out.append((encoder, name, r2))
    return spark.createDataFrame(out, "encoder string, regressor string, r2 double")


def _via_dummies(rows: DataFrame, vocab: dict[str, list[str]]) -> DataFrame:
    """Rebuild the categorical columns from dummy columns (the dummy encoder's view of a row)."""
    keep = [c for c in rows.columns if c not in CATEGORICALS]
    wide = dummies(rows, vocab, keep=[*keep, *CATEGORICALS])
    names = dummy_names(vocab)
    decoded = []
    for c in CATEGORICALS:
        picks = [F.when(F.col(f"`{name}`") == 1, F.lit(v)) for col, v, name in names if col == c]
        decoded.append((F.coalesce(*picks) if picks else F.lit(None).cast("string")).alias(c))
    return wide.select(*keep, *decoded)


def fit_supplied_model(spark: SparkSession, data_dir: str, encoder: Estimator | Transformer | None = None,
                       regressor: Estimator | None = None, catalog_dir: str | None = None,
                       start: str = COHORT_START, end: str = FIT_END) -> DataFrame:
    """Train the caller's encoder and regressor on the stored catalog and predict its held-out titles.

    Both are MLlib stages; the regressor reads ``label`` and adds ``prediction``. By default
    a title is predicted the mean of its type and collection. The catalog table in
    ``catalog_dir`` is built from the feed if it does not exist.
    """
    stored = build_catalog_table(spark, data_dir, catalog_dir)
    rows = with_label(cohort(stored, start, end)).withColumn("_test", held_out("item_bibnum"))
    stages = [encoder or type_and_collection(), regressor or CategoryMean()]
    model = Pipeline(stages=stages).fit(rows.where(~F.col("_test")))
    return model.transform(rows.where("_test")).select(
        *CATALOG_KEY, F.col("label").cast("bigint").alias("actual"), F.col("prediction").alias("predicted"))


FIT_SUPPLIED_MODEL_SQL = R.LOADED_CATALOG + f""",
c AS (SELECT *, coalesce(('0x' || substr(md5('42:' || item_bibnum), 1, 8))::BIGINT % 10 = 0, FALSE) AS held FROM cat
      WHERE first_checkout > TIMESTAMP '2005-04-12' AND first_checkout < TIMESTAMP '2006-04-12')
SELECT {R.KEY}, first_6mo_checkouts AS actual,
       coalesce((SELECT avg(t.first_6mo_checkouts) FROM c t WHERE NOT t.held AND t.item_type IS NOT DISTINCT FROM c.item_type
                 AND t.item_collection IS NOT DISTINCT FROM c.item_collection),
                (SELECT avg(first_6mo_checkouts) FROM c WHERE NOT held)) AS predicted
FROM c WHERE held
"""


def retrain_demand_model(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                         current_cut: str = HISTORY_END, candidate_cut: str = "2019-05-01") -> DataFrame:
    """Fold the later delivery into the catalog, retrain, and publish the new model if it predicts better.

    ``out_dir`` holds the catalog and the models as versioned tables, so the model before
    stays readable. The first run trains the current model on the catalog without the
    delivery. Both models are compared on the titles held out from the new one. The
    published model's predictions for upcoming titles go to ``predictions``.
    """
    work = out_dir or new_work_dir(spark, "retrained")

    def fitted(stored: DataFrame, cut: str) -> tuple[DataFrame, DataFrame]:
        used = finished_by(with_label(stored), cut).where(F.col("first_checkout") > F.lit(COHORT_START).cast("timestamp_ntz"))
        used = reuse(used.withColumn("_test", held_out("item_bibnum")))
        train = used.where(~F.col("_test"))
        return linear.fit_ridge(train).withColumn("n_train", F.lit(train.count())), used.where("_test")

    current = read_versioned(spark, f"{work}/model")
    if current is None:
        before = read_versioned(spark, f"{work}/catalog")
        if before is None:
            before = publish_version(loaded_catalog(spark, data_dir), f"{work}/catalog")
        current = publish_version(fitted(before, current_cut)[0], f"{work}/model")
    candidate, test = fitted(refresh_feature_tables(spark, data_dir, work), candidate_cut)
    keep = [*CATALOG_KEY, "label"]
    r2 = [linear.r2(linear.score(test.select(*keep), w.drop("n_train"), keep=keep)).first()["r2"] for w in (current, candidate)]
    better = None not in r2 and r2[1] > r2[0]
    published = publish_version(candidate, f"{work}/model") if better else current
    publish_version(linear.score(releases(spark, data_dir), published.drop("n_train"), keep=["item_bibnum"]), f"{work}/predictions")
    return spark.createDataFrame(
        [("current", current.first()["n_train"], r2[0], not better), ("candidate", candidate.first()["n_train"], r2[1], better)],
        "model string, n_train long, r2 double, published boolean")
