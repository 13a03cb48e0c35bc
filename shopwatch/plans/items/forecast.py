"""View count forecasting to predict hot items one hour ahead."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shopwatch.functions.time import (
    HOUR_MS,
    HOURS_PER_DAY,
    MINUTE_MS,
    floor_div,
    seconds_to_millis,
    cyclical_time_features,
)
from shopwatch.operators.models import fit_ridge_regression
from shopwatch.plans.items.views import read_views
from shopwatch.session import materialize


def forecast_views(views: DataFrame, test_hours: int = HOURS_PER_DAY) -> DataFrame:
    """Forecast views in each of the last ``test_hours`` hours for items viewed in the preceding hour.

    The model is a ridge regression on log-transformed lagged counts and time-of-day features.
    It is trained only on the hours before the test period.
    """
    time_ms = seconds_to_millis("event_time")
    hourly_counts = materialize(
        views.groupBy("item_id", floor_div(time_ms, HOUR_MS).alias("hour")).agg(
            F.count("*").alias("previous_count"),
            F.count_distinct("user_id").alias("viewers"),
            F.count_if(F.pmod(time_ms, F.lit(HOUR_MS)) >= 45 * MINUTE_MS).alias(
                "last_quarter"
            ),
        )
    )
    latest_hour = hourly_counts.agg(F.max("hour")).first()[0] or 0
    item_window = Window.partitionBy("item_id").orderBy("hour")

    def sum_views_between(start: int, end: int) -> Column:
        return F.coalesce(
            F.sum("previous_count").over(item_window.rangeBetween(start, end)), F.lit(0)
        )

    lag_features = {
        "hour_before": sum_views_between(-1, -1),
        "hours_before": sum_views_between(-5, -2),
        "day_before": sum_views_between(1 - HOURS_PER_DAY, -6),
        "same_hour_yesterday": sum_views_between(1 - HOURS_PER_DAY, 1 - HOURS_PER_DAY),
    }
    samples = materialize(
        hourly_counts.withColumns(
            {
                **lag_features,
                "view_count": sum_views_between(1, 1),
                "hour_end": (F.col("hour") + 2) * HOUR_MS,
            }
        )
        .filter(F.col("hour") < latest_hour)
        .withColumn("is_test", F.col("hour") >= latest_hour - test_hours)
    )
    log_counts = [
        F.log1p(name)
        for name in ("previous_count", "viewers", "last_quarter", *lag_features)
    ]
    time_features = cyclical_time_features(F.col("hour_end"))
    features = [
        *log_counts,
        *[feature * log_counts[1] for feature in log_counts],
        *time_features,
        *[feature * log_counts[1] for feature in time_features],
    ]
    log_prediction = fit_ridge_regression(
        samples.filter(~F.col("is_test")),
        features,
        F.log1p("view_count"),
        fallback=log_counts[0],
    )
    # Counts fit in 64 bits, so clamp to that range to keep the forecast finite for any model output.
    forecast = F.expm1(
        F.least(F.greatest(log_prediction, F.lit(0.0)), F.log(F.lit(2.0**63)))
    )
    return samples.filter("is_test").select(
        "item_id",
        "hour_end",
        "previous_count",
        "view_count",
        forecast.alias("forecast"),
    )


def item_view_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return forecast and actual views per active item for each of the last 24 hours."""
    return forecast_views(read_views(spark, data_dir))
