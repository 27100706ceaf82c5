"""Forecast daily orders per product category."""

from __future__ import annotations

from collections.abc import Callable
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F

from starmill.functions.dates import timestamp_literal, utc
from starmill.operators.combine import union_all
from starmill.plans import extracts
from starmill.scratch import materialize
from starmill.sources.tables import HISTORY_START, ParquetSource, Source

FORECAST_START = utc("2013-10-01")

# Pseudocount added to daily orders, so sparse history has little effect on the growth estimate.
_PRIOR_ORDERS = 0.1
# A day-of-year effect gets half weight at this many standard deviations from the monthly baseline.
_SIGNIFICANCE_THRESHOLD = 3


def daily_demand(source: Source) -> DataFrame:
    """Count distinct orders per product category and day, omitting days without sales."""
    subcategories = source.table("code_lists").selectExpr(
        "code_id AS subcategory_id", "parent_id AS category_id"
    )
    product_categories = source.table("products").join(
        subcategories.dropna(), "subcategory_id"
    )
    return (
        extracts.order_items(
            extracts.source_lines(source), extracts.extract_orders(source)
        )
        .join(product_categories, "product_id")
        .groupBy("category_id", F.to_date("order_date").alias("day"))
        .agg(F.count_distinct("order_id").alias("demand"))
    )


def _category_window(*partition_cols: Column | str) -> WindowSpec:
    return Window.partitionBy("category_id", *partition_cols)


def _with_forecast(series: DataFrame) -> DataFrame:
    """Add ``forecast`` to a daily ``demand`` series with no missing dates.

    ``year`` and ``week`` must be offsets from the forecast start, negative for historical rows.
    """
    day, default_factor = F.col("day"), F.lit(1.0)
    weekly_mean = F.col("weekly")
    level = F.col("level")
    weekday_factor = F.col("rhythm")
    median_level = F.nullif(
        F.median(weekly_mean).over(_category_window("year")), F.lit(0)
    )
    prior_year_window = _category_window().orderBy("year").rangeBetween(-1, -1)
    growth = (level + _PRIOR_ORDERS) / (
        F.max(level).over(prior_year_window) + _PRIOR_ORDERS
    )

    def estimate_factor(
        agg_func: Callable, ratio: Column, *season_cols: Column
    ) -> Column:
        return F.coalesce(
            agg_func(ratio).over(_category_window(*season_cols)), default_factor
        )

    last_level = F.max(F.when(F.col("year") == -1, level)).over(_category_window())
    month_factor = estimate_factor(
        F.median, F.try_divide(weekly_mean, level), F.month(day)
    )
    day_factor = estimate_factor(
        F.median,
        F.try_divide("demand", level * weekday_factor),
        F.month(day),
        F.day(day),
    )
    deviation = F.col("surprise")
    day_weight = deviation**2 / (
        deviation**2 + _SIGNIFICANCE_THRESHOLD**2 * (F.col("ordinary") + 1)
    )
    derived_columns = {
        "weekly": F.avg("demand").over(_category_window("week")),
        "level": F.coalesce(
            median_level, F.avg("demand").over(_category_window("year"))
        ),
        "growth": F.when(F.count("demand").over(prior_year_window) >= 365, growth),
        "rhythm": estimate_factor(
            F.avg, F.try_divide("demand", weekly_mean), F.weekday(day)
        ),
        "base": last_level
        * estimate_factor(F.median, F.col("growth"))
        * weekday_factor,
        "ordinary": F.col("base") * month_factor,
        "surprise": F.col("base") * day_factor - F.col("ordinary"),
        "forecast": F.col("ordinary") + day_weight * deviation,
    }
    for name, expr in derived_columns.items():
        series = series.withColumn(name, expr)
    return series


def demand_forecast(
    spark: SparkSession,
    data_dir: str,
    since: datetime = HISTORY_START,
    start: datetime = FORECAST_START,
    days: int = 92,
) -> DataFrame:
    """Forecast daily orders per category for ``days`` days (at most 365) from ``start``.

    The baseline is the median of last year's weekly averages. It is multiplied by year-over-year
    growth and by weekday, month and day-of-year seasonal factors, all estimated from the history
    before ``start``. The last two are medians across years, which dampens one-off spikes but
    preserves annual peaks. The model uses one row per category and day, regardless of sales volume.
    """
    if not 1 <= days <= 365:
        raise ValueError("days must lie between 1 and 365")
    demand = materialize(
        daily_demand(ParquetSource(spark, data_dir).dated(since, start))
    )
    first_day = F.to_date(timestamp_literal(start))
    day = F.col("day")
    calendar = F.sequence(
        F.to_date(timestamp_literal(since)), F.date_add(first_day, days - 1)
    )
    date_spine = (
        demand.select("category_id")
        .distinct()
        .withColumn("day", F.explode(calendar))
        .withColumn("demand", F.when(day < first_day, 0))
    )
    series = (
        union_all([demand, date_spine])
        .groupBy("category_id", "day")
        .agg(F.sum("demand").alias("demand"))
        .withColumn("year", F.floor(F.months_between(day, first_day) / 12))
        .withColumn("week", F.floor(F.datediff(day, first_day) / 7))
    )
    return (
        _with_forecast(series)
        .filter(day >= first_day)
        .select("category_id", day, "forecast")
    )
