"""Purchase planning: how many copies of each upcoming title to buy.

Demand comes from the saved demand model (predicted checkouts in the first
six months). Supply is measured from history: for each past title, its
checkouts per physical copy in its first six months; the median of that
rate over titles of the same item type and collection is what one copy of a
comparable title can serve. Suggested copies = ceil(predicted / rate), at
least one. Categories without history fall back to the median over all
titles.
"""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lendcast.functions.parse import plus_months
from lendcast.operators.catalog import catalog_by_title, finished_by, window_counts
from lendcast.operators.checkouts import checkouts
from lendcast.operators.comparables import closest_titles, heading_sets
from lendcast.plans import sql_definitions as R
from lendcast.plans.common import HISTORY_END, events, table
from lendcast.plans.model_jobs import predict_with, releases, train_demand_model
from lendcast.session import new_work_dir, reuse

MONTHS = 6


def copy_turnover(checkout_rows: DataFrame, titles: DataFrame, months: int = MONTHS) -> DataFrame:
    """Per title: checkouts before ``first + months`` and the distinct copies lent.

    Checkouts without a barcode count as checkouts but name no copy. The title
    table is stored first, so that both sides of the join are shuffled for it
    alone and adaptive execution can split an oversized title.
    """
    window_end = reuse(titles.select("item_bibnum", plus_months("first_checkout", months).alias("_end")))
    early = checkout_rows.select("item_bibnum", "itembarcode", "event_datetime").join(window_end, "item_bibnum") \
        .where(F.col("event_datetime") < F.col("_end"))
    per_copy = early.groupBy("item_bibnum", "itembarcode").agg(F.count(F.lit(1)).alias("_n"))
    return per_copy.groupBy("item_bibnum").agg(
        F.sum("_n").alias("n_checkouts"), F.count("itembarcode").alias("n_copies"))


def copies_to_buy(spark: SparkSession, data_dir: str, model_dir: str | None = None,
                  accuracy: int = 10_000) -> DataFrame:
    """Suggested copies per upcoming title from predicted demand and comparable titles' copy turnover."""
    path = model_dir or new_work_dir(spark, "demand_model")
    train_demand_model(spark, data_dir, out_dir=path)
    demand = predict_with(PipelineModel.load(path), releases(spark, data_dir)) \
        .join(releases(spark, data_dir).select("item_bibnum", "item_type", "item_collection"), "item_bibnum")
    ev = events(spark, data_dir, keep=("itembarcode",))
    # A title whose six months are not over would understate what a copy serves.
    titles = finished_by(catalog_by_title(ev), HISTORY_END).select(
        "item_bibnum", "item_type", "item_collection", "first_checkout")
    titles = reuse(titles)
    turnover = reuse(copy_turnover(checkouts(ev, require_bibnum=True), titles).join(
        titles.drop("first_checkout"), "item_bibnum"))
    rate = F.try_divide("n_checkouts", "n_copies")
    per_category = turnover.groupBy("item_type", "item_collection").agg(
        F.percentile_approx(rate, 0.5, accuracy).alias("checkouts_per_copy"))
    overall = turnover.agg(F.percentile_approx(rate, 0.5, accuracy)).scalar()
    cond = [demand[c].eqNullSafe(per_category[c]) for c in ("item_type", "item_collection")]
    joined = demand.join(per_category, cond, "left").select(
        demand.item_bibnum, demand.item_type, demand.item_collection, "predicted_checkouts",
        F.coalesce("checkouts_per_copy", overall).alias("checkouts_per_copy"))
    copies = F.greatest(F.lit(1), F.ceil(F.col("predicted_checkouts") / F.col("checkouts_per_copy")))
    return joined.withColumn("suggested_copies", copies.cast("bigint"))


def title_copy_turnover(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per title: checkouts and distinct copies in its first six months."""
    ev = events(spark, data_dir, keep=("itembarcode",))
    return copy_turnover(checkouts(ev, require_bibnum=True), catalog_by_title(ev))


TITLE_COPY_TURNOVER_SQL = "WITH " + R.events_cte() + ",\n" + \
    R.latest_cte("ev", "co", "event_datetime IS NOT NULL AND item_bibnum IS NOT NULL") + """,
f AS (SELECT item_bibnum, min(event_datetime) AS first_checkout FROM ev
      WHERE event_datetime IS NOT NULL AND item_bibnum IS NOT NULL GROUP BY 1)
SELECT co.item_bibnum, count(*) AS n_checkouts, count(DISTINCT co.itembarcode) AS n_copies
FROM co JOIN f USING (item_bibnum)
WHERE co.event_datetime < f.first_checkout + INTERVAL 6 MONTH
GROUP BY 1
"""


def comparable_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five past titles closest in subject to each upcoming one, and their checkouts in their first six months."""
    held = reuse(checkouts(events(spark, data_dir)).where("item_bibnum IS NOT NULL")
                 .select("item_bibnum", "event_datetime", "item_subjects"))
    times = reuse(held.select(F.col("item_bibnum").alias("_kid"), "event_datetime").distinct())
    past = reuse(finished_by(window_counts(times, MONTHS), HISTORY_END).select(
        F.col("_kid").alias("item_bibnum"), F.col("_count").cast("bigint").alias("first_6mo_checkouts")))
    closest = closest_titles(
        reuse(heading_sets(table(spark, data_dir, "new_releases"))),
        reuse(heading_sets(held.join(past, "item_bibnum", "left_semi"))))
    return closest.join(past.withColumnRenamed("item_bibnum", "similar_bibnum"), "similar_bibnum").select(
        "item_bibnum", "similar_rank", "similar_bibnum", "similarity", "first_6mo_checkouts")


def _headings_sql(source: str) -> str:
    return f"""SELECT DISTINCT item_bibnum, trim(h) AS h FROM (
  SELECT item_bibnum, unnest(string_split(item_subjects, ', ')) AS h FROM {source}) WHERE trim(h) != ''"""


COMPARABLE_TITLES_SQL = "WITH " + R.events_cte() + ",\n" + R.latest_cte("ev", "lat", "event_datetime IS NOT NULL") + f""",
co AS (SELECT * FROM lat WHERE item_bibnum IS NOT NULL),
f AS (SELECT item_bibnum, min(event_datetime) + INTERVAL 6 MONTH AS until FROM co GROUP BY 1),
past AS (SELECT item_bibnum, count(DISTINCT event_datetime) AS n FROM co JOIN f USING (item_bibnum)
         WHERE event_datetime < until AND until <= TIMESTAMP '2019-04-01' GROUP BY 1),
ph AS (SELECT * FROM ({_headings_sql("co")}) WHERE item_bibnum IN (SELECT item_bibnum FROM past)),
rh AS ({_headings_sql("new_releases")}),
s AS (SELECT rh.item_bibnum, ph.item_bibnum AS similar_bibnum, count(*) AS c FROM rh JOIN ph USING (h) GROUP BY ALL),
r AS (SELECT s.*, c / (a.n + b.n - c) AS similarity FROM s
      JOIN (SELECT item_bibnum, count(*) AS n FROM rh GROUP BY 1) a USING (item_bibnum)
      JOIN (SELECT item_bibnum, count(*) AS n FROM ph GROUP BY 1) b ON b.item_bibnum = similar_bibnum)
SELECT r.item_bibnum, row_number() OVER (PARTITION BY r.item_bibnum ORDER BY similarity DESC, similar_bibnum) AS similar_rank,
       similar_bibnum, similarity, past.n AS first_6mo_checkouts
FROM r JOIN past ON past.item_bibnum = similar_bibnum QUALIFY similar_rank <= 5
"""
