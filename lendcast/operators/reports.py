"""Circulation reports over checkouts: when, what and how much the library lends.

Inputs are checkout rows as produced by ``operators.checkouts.checkouts``.
Every report aggregates before it joins, so a title that dominates the
history adds rows to a partial aggregate, not to one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lendcast.functions.parse import code, month_start
from lendcast.functions.text import call_class, headings, normal_title
from lendcast.operators.catalog import finished_by, window_counts
from lendcast.session import reuse


def day_spine(spark: SparkSession, start: str, end_exclusive: str, col: str = "event_date") -> DataFrame:
    """Every day in ``[start, end_exclusive)``; empty when start is not before the end."""
    lo, hi = F.lit(start).cast("date"), F.date_sub(F.lit(end_exclusive).cast("date"), 1)
    return spark.range(1).select(
        F.explode(F.when(lo <= hi, F.sequence(lo, hi)).otherwise(F.array().cast("array<date>"))).alias(col)
    )


def daily_counts(checkouts: DataFrame, spine: DataFrame) -> DataFrame:
    """Checkouts and distinct titles per day of the spine, zero days included."""
    per_day = checkouts.groupBy(F.to_date("event_datetime").alias("event_date")).agg(
        F.count(F.lit(1)).alias("n_checkouts"),
        F.count_distinct("item_bibnum").alias("n_titles"),
    )
    return spine.join(per_day, "event_date", "left").select(
        "event_date",
        F.coalesce("n_checkouts", F.lit(0)).alias("n_checkouts"),
        F.coalesce("n_titles", F.lit(0)).alias("n_titles"),
    )


def monthly_rollup(checkouts: DataFrame) -> DataFrame:
    """Checkouts per month, normalised type and collection, with type, month and grand subtotals."""
    level = (
        F.when(F.grouping_id() == 0, "detail").when(F.grouping_id() == 1, "type")
        .when(F.grouping_id() == 3, "month").otherwise("all")
    )
    return (
        checkouts.select(
            month_start("event_datetime").alias("month_start"),
            code("item_type").alias("item_type"),
            code("item_collection").alias("item_collection"),
        )
        .rollup("month_start", "item_type", "item_collection")
        .agg(F.count(F.lit(1)).alias("n_checkouts"), level.alias("grouping_level"))
        .select("grouping_level", "month_start", "item_type", "item_collection", "n_checkouts")
    )


def top_titles_per_month(checkouts: DataFrame, top: int = 10) -> DataFrame:
    """The ``top`` most borrowed titles of each month (ties: smaller title number first)."""
    counts = checkouts.groupBy(month_start("event_datetime").alias("month_start"), "item_bibnum") \
        .agg(F.count(F.lit(1)).alias("n_checkouts"))
    w = Window.partitionBy("month_start").orderBy(F.col("n_checkouts").desc(), F.col("item_bibnum"))
    return (
        counts.withColumn("month_rank", F.row_number().over(w))
        .where(F.col("month_rank") <= top)
        .select("month_start", "month_rank", "item_bibnum", "n_checkouts")
    )


def month_offset(first: str, ts: str) -> F.Column:
    """Largest m >= 0 with ``first + m calendar months <= ts`` (month ends clamped)."""
    est = (F.year(ts) - F.year(first)) * 12 + (F.month(ts) - F.month(first))
    shifted = F.col(first) + F.make_ym_interval(F.lit(0), est)
    return F.when(shifted > F.col(ts), est - 1).otherwise(est)


def demand_curve(checkouts: DataFrame, released_from: str, horizon: int = 24) -> DataFrame:
    """Checkouts by months since each title's first checkout, per normalised item type.

    The title table (first time and type per title) is stored before it is joined
    back to the checkouts. Both sides are then shuffled for the join alone, so
    adaptive execution can split the partition of an oversized title.
    """
    checkouts = reuse(checkouts.select("item_bibnum", "event_id", "event_datetime", "item_type"))
    firsts = checkouts.groupBy("item_bibnum").agg(
        F.min(F.struct("event_datetime", "event_id", code("item_type").alias("t"))).alias("_f"))
    firsts = reuse(firsts.select(
        "item_bibnum", F.col("_f.event_datetime").alias("_first"), F.col("_f.t").alias("item_type"),
    ).where(F.col("_first") >= F.lit(released_from).cast("timestamp_ntz")))
    titles = firsts.groupBy("item_type").agg(F.count(F.lit(1)).alias("n_titles"))
    curve = (
        checkouts.select("item_bibnum", "event_datetime")
        .join(firsts, "item_bibnum")
        .select("item_type", month_offset("_first", "event_datetime").cast("int").alias("month_offset"))
        .where(F.col("month_offset") < horizon)
        .groupBy("item_type", "month_offset").agg(F.count(F.lit(1)).alias("n_checkouts"))
    )
    return curve.join(titles, curve.item_type.eqNullSafe(titles.item_type)).select(
        curve.item_type, "month_offset", "n_titles", "n_checkouts")


def subject_headings(checkouts: DataFrame) -> DataFrame:
    """Checkouts and distinct titles per subject heading."""
    exploded = checkouts.select("item_bibnum", F.explode(headings(F.col("item_subjects"))).alias("heading"))
    return exploded.groupBy("heading").agg(
        F.count(F.lit(1)).alias("n_checkouts"), F.count_distinct("item_bibnum").alias("n_titles"))


def with_share(counts: DataFrame, n_col: str = "n_checkouts") -> DataFrame:
    """Add ``share_of_all``: each row's count over the total.

    The counts are computed once; the total is a scalar subquery over them,
    so the source is not read a second time.
    """
    counts = reuse(counts)
    total = counts.agg(F.sum(n_col)).scalar()
    return counts.withColumn("share_of_all", F.col(n_col) / total)


def hourly_weekday(checkouts: DataFrame) -> DataFrame:
    """Checkouts by ISO weekday (1 = Monday) and hour, with each cell's share of all."""
    counts = checkouts.groupBy(
        ((F.dayofweek("event_datetime") + 5) % 7 + 1).alias("weekday"),
        F.hour("event_datetime").alias("hour_of_day"),
    ).agg(F.count(F.lit(1)).alias("n_checkouts"))
    return with_share(counts)


def copies(checkouts: DataFrame) -> DataFrame:
    """Per title: checkouts, distinct copies (barcodes) and the span of its circulation."""
    return checkouts.groupBy("item_bibnum").agg(
        F.count(F.lit(1)).alias("n_checkouts"),
        F.count_distinct("itembarcode").alias("n_copies"),
        F.min("event_datetime").alias("first_checkout"),
        F.max("event_datetime").alias("last_checkout"),
    ).select(
        "item_bibnum", "n_checkouts", "n_copies",
        F.try_divide(F.col("n_checkouts").cast("double"), F.col("n_copies")).alias("checkouts_per_copy"),
        "first_checkout", "last_checkout",
    )


def dormant(checkouts: DataFrame, as_of: str, idle_days: int = 365) -> DataFrame:
    """Titles whose latest checkout before ``as_of`` is more than ``idle_days`` earlier."""
    cut = F.lit(as_of).cast("date")
    return (
        checkouts.groupBy("item_bibnum").agg(
            F.max("event_datetime").alias("last_checkout"), F.count(F.lit(1)).alias("n_checkouts"))
        .where(F.col("last_checkout") < F.date_sub(cut, idle_days).cast("timestamp_ntz"))
        .select("item_bibnum", "last_checkout", "n_checkouts",
                F.datediff(cut, F.to_date("last_checkout")).alias("days_idle"))
    )


def call_classes(checkouts: DataFrame) -> DataFrame:
    """Checkouts, distinct titles and share of all per shelf class of the call number."""
    counts = checkouts.groupBy(call_class(F.col("item_callnum")).alias("call_class")).agg(
        F.count(F.lit(1)).alias("n_checkouts"), F.count_distinct("item_bibnum").alias("n_titles"))
    return with_share(counts)


def rolling_title_days(checkouts: DataFrame, days: int = 28) -> DataFrame:
    """Per title and day with checkouts: that day's count and the trailing ``days``-day total.

    Checkouts are first reduced to one row per title and day, so a window
    partition holds at most one row per day of history.
    """
    daily = checkouts.groupBy("item_bibnum", F.to_date("event_datetime").alias("event_date")) \
        .agg(F.count(F.lit(1)).alias("n_day"))
    day_no = F.unix_date("event_date")
    w = Window.partitionBy("item_bibnum").orderBy(day_no).rangeBetween(-(days - 1), 0)
    return daily.select("item_bibnum", "event_date", "n_day", F.sum("n_day").over(w).alias(f"n_{days}d"))


def _distinct_with_null(c: str) -> F.Column:
    return F.count_distinct(c) + F.max(F.col(c).isNull().cast("int"))


def attribute_conflicts(checkouts: DataFrame) -> DataFrame:
    """Title numbers whose checkouts disagree on type, collection, title text or subjects."""
    attrs = ["item_type", "item_collection", "item_title", "item_subjects"]
    variants = checkouts.select("item_bibnum", *attrs).distinct()
    return (
        variants.groupBy("item_bibnum").agg(
            F.count(F.lit(1)).alias("n_variants"),
            _distinct_with_null("item_type").alias("n_types"),
            _distinct_with_null("item_collection").alias("n_collections"),
            _distinct_with_null("item_title").alias("n_titles"),
            _distinct_with_null("item_subjects").alias("n_subjects"),
        ).where(F.col("n_variants") > 1)
    )


def shared_titles(events: DataFrame) -> DataFrame:
    """Normalised title texts held by two or more title numbers."""
    pairs = events.where(F.col("item_title").isNotNull() & F.col("item_bibnum").isNotNull()) \
        .select("item_title", "item_bibnum").distinct()
    normal = pairs.select(normal_title(F.col("item_title")).alias("normalized_title"), "item_bibnum").distinct()
    return normal.groupBy("normalized_title").agg(
        F.count(F.lit(1)).alias("n_bibnums"), F.min("item_bibnum").alias("min_bibnum"),
    ).where(F.col("n_bibnums") >= 2)


def subject_trend(checkouts: DataFrame, as_of: str, months: int = 6) -> DataFrame:
    """Per subject heading and year of first checkout: titles, their mean label and its change on the year before.

    The label counts distinct checkout times in the title's first ``months``
    months; titles whose months were not over by ``as_of`` are left out. A title
    has the headings of all its checkouts, each once.
    """
    rows = reuse(checkouts.select("item_bibnum", "event_datetime", "item_subjects"))
    points = rows.select(F.col("item_bibnum").alias("_kid"), "event_datetime").distinct()
    labels = finished_by(window_counts(reuse(points), months), as_of, months)
    found = rows.select("item_bibnum", "item_subjects").distinct() \
        .select(F.col("item_bibnum").alias("_kid"), F.explode(headings(F.col("item_subjects"))).alias("heading")).distinct()
    per_year = found.join(labels, "_kid").groupBy("heading", F.year("first_checkout").alias("first_year")).agg(
        F.count(F.lit(1)).alias("n_titles"), F.avg("_count").alias("mean_label"))
    years = Window.partitionBy("heading").orderBy("first_year")  # one row per year of history
    last = F.when(F.lag("first_year").over(years) == F.col("first_year") - 1, F.lag("mean_label").over(years))
    return per_year.withColumn("change", F.col("mean_label") - last)


def turnover(checkouts: DataFrame, last_month: str) -> DataFrame:
    """Per collection and month: checkouts, copies lent so far, and checkouts per copy.

    A copy counts from its first checkout in the collection on, also in months in
    which it is idle. Months run without gaps from the collection's first to ``last_month``.
    """
    rows = checkouts.select(code("item_collection").alias("item_collection"), "itembarcode",
                            F.trunc(F.to_date("event_datetime"), "month").alias("month_start"))
    per_copy = reuse(rows.groupBy("item_collection", "itembarcode", "month_start").agg(F.count(F.lit(1)).alias("_n")))
    lent = per_copy.groupBy("item_collection", "month_start").agg(F.sum("_n").alias("_n"), F.lit(0).cast("long").alias("_new"))
    new = per_copy.where("itembarcode IS NOT NULL").groupBy("item_collection", "itembarcode").agg(F.min("month_start").alias("month_start")) \
        .groupBy("item_collection", "month_start").agg(F.lit(0).cast("long").alias("_n"), F.count(F.lit(1)).alias("_new"))
    months = lent.groupBy("item_collection").agg(F.min("month_start").alias("_first")).select(
        "item_collection", F.explode(F.sequence("_first", F.lit(last_month).cast("date"), F.expr("INTERVAL 1 MONTH"))).alias("month_start"),
        F.lit(0).cast("long").alias("_n"), F.lit(0).cast("long").alias("_new"))
    monthly = lent.unionByName(new).unionByName(months).groupBy("item_collection", "month_start").agg(
        F.sum("_n").alias("n_checkouts"), F.sum("_new").alias("_new"))
    so_far = Window.partitionBy("item_collection").orderBy("month_start")  # one row per month of history
    return monthly.withColumn("n_copies", F.sum("_new").over(so_far)).drop("_new") \
        .withColumn("checkouts_per_copy", F.try_divide("n_checkouts", "n_copies"))
