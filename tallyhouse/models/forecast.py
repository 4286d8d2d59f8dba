"""Monthly sales forecasts per category, using a multiplicative model of level, trend and seasonality.

The input has one row per category and month, so all window partitions are small.
"""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.analytics.trends import fill_missing_months
from tallyhouse.functions.dates import month_index

# Half-life of the exponential decay weights, which are applied to the full history.
HALF_LIFE_MONTHS = 48

# Weight of the pooled seasonality prior, in equivalent years of a category's own history.
SEASONAL_PRIOR_YEARS = 0.5


def forecast_sales(monthly_sales: DataFrame, cutoff: date, horizon: int) -> DataFrame:
    """Forecast ``horizon`` months starting at the cutoff month, fitting only on earlier months.

    ``monthly_sales`` has ``category``, ``month_start`` and ``sales``. The result has ``forecast_sales``,
    ``actual_sales`` and ``baseline_sales`` (the category's mean over the twelve months before the cutoff).

    Year-over-year growth is pooled across categories, using months with sales in both years. Relative to that
    trend, a category's level is estimated from all its sales, and its seasonality from each calendar month's sales.
    """
    forecast_start = F.lit(cutoff.replace(day=1))
    history = monthly_sales.filter(F.col("month_start") < forecast_start)
    grid = fill_missing_months(
        history, last=F.add_months(forecast_start, horizon - 1)
    ).select(
        "category",
        "month_start",
        "sales",
        (month_index("month_start") - month_index(forecast_start)).alias("ahead"),
    )

    def build_trend_ratio_sql(window_spec: str) -> str:
        return f"try_divide(sum(weight * known) OVER ({window_spec}), sum(weighted_trend) OVER ({window_spec}))"

    column_exprs = {
        "known": "if(ahead < 0, greatest(double(sales), 0), NULL)",
        "weight": f"power(2, ahead / {HALF_LIFE_MONTHS})",
        "year_before": "lag(known, 12) OVER (PARTITION BY category ORDER BY ahead)",
        "compared": "if(known > 0 AND year_before > 0, weight, NULL)",
        "growth": "coalesce(try_divide(sum(compared * known) OVER (), sum(compared * year_before) OVER ()), 1)",
        "trend": "power(growth, ahead / 12)",
        "weighted_trend": "if(ahead < 0, weight * trend, NULL)",
        "level": build_trend_ratio_sql("PARTITION BY category"),
        "shared_level": build_trend_ratio_sql("PARTITION BY month(month_start)"),
        "shared_season": f"coalesce(try_divide(shared_level, {build_trend_ratio_sql('')}), 1)",
        "own_level": f"coalesce({build_trend_ratio_sql('PARTITION BY category, month(month_start)')}, 0)",
        "own_years": "count(known) OVER (PARTITION BY category, month(month_start))",
        "forecast_sales": f"""trend * (own_years * own_level + {SEASONAL_PRIOR_YEARS} * level * shared_season)
                              / (own_years + {SEASONAL_PRIOR_YEARS})""",
        "baseline_sales": "double(sum(if(ahead BETWEEN -12 AND -1, sales, 0)) OVER (PARTITION BY category)) / 12",
    }
    for name, expression in column_exprs.items():
        grid = grid.withColumn(name, F.expr(expression))
    join_condition = F.expr(
        "planned.category <=> actual.category AND planned.month_start = actual.month_start"
    )
    return (
        grid.filter("ahead >= 0")
        .alias("planned")
        .join(monthly_sales.alias("actual"), join_condition, "left")
        .selectExpr(
            "planned.category",
            "planned.month_start",
            "forecast_sales",
            "double(coalesce(actual.sales, 0)) AS actual_sales",
            "baseline_sales",
        )
    )


def compute_forecast_errors(forecasts: DataFrame) -> DataFrame:
    """Return one row with the total absolute error of the forecast and of the baseline."""
    return forecasts.selectExpr(
        "sum(abs(forecast_sales - actual_sales)) AS forecast_error",
        "sum(abs(baseline_sales - actual_sales)) AS baseline_error",
    )
