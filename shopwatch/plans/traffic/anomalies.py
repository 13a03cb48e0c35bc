"""Detect hourly traffic anomalies against a per-URL seasonal baseline."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shopwatch.functions.time import HOUR_MS, HOURS_PER_DAY, floor_div, floor_to
from shopwatch.plans.traffic.requests import read_requests
from shopwatch.session import materialize
from shopwatch.sources.feeds import drop_nulls, read_table

# Median absolute deviation (MAD) of the standard normal distribution.
_NORMAL_MAD = 0.6745
# The two baselines are averaged if they differ by less than this many standard deviations.
_AGREEMENT = 2
# A day or hour below this fraction of the typical request volume is assumed to contain only outliers.
_MIN_COVERAGE_RATIO = 0.05


def find_anomalies(requests: DataFrame, threshold: float = 4.0) -> DataFrame:
    """Return the hourly windows where a URL's traffic is at least ``threshold`` deviations from its baseline.

    The baseline is the URL's median hit count for that hour of day, so an anomaly does not shift its own
    baseline. A second estimate scales the URL's typical volume by site-wide daily seasonality; when the two
    agree, they are averaged to reduce variance. The baseline is capped at the URL's peak hourly count.
    Counts are Anscombe-transformed before comparison to stabilize their variance, and overdispersed URLs
    get a wider tolerance.

    Only days covered by the feed are used, so records with weeks of clock skew do not affect the result.
    Within those days, hours with no requests count as 0.
    """
    hour = F.col("hour")
    hits = F.col("hit_count")
    residual = F.col("excess")
    by_url_hour = requests.groupBy(
        "url", floor_div(F.col("event_time_ms"), HOUR_MS).alias("hour")
    )
    hourly_counts = materialize(by_url_hour.agg(F.count("*").alias("hit_count")))
    site_counts = materialize(_get_covered_hours(hourly_counts))
    seasonality = _site_hourly_median(site_counts)
    url_window = Window.partitionBy("url")
    url_hour_window = Window.partitionBy("url", _hour_of_day())
    url_baseline = F.col("own")
    site_baseline = F.col("like_site")
    baseline = F.when(
        F.abs(_anscombe_transform(url_baseline) - _anscombe_transform(site_baseline))
        < _AGREEMENT,
        (url_baseline + site_baseline) / 2,
    ).otherwise(url_baseline)
    return (
        _fill_missing_hours(hourly_counts, site_counts, threshold)
        .withColumn(
            "like_site", F.median(hits / seasonality).over(url_window) * seasonality
        )
        .withColumn("own", F.median(hits).over(url_hour_window))
        .withColumn("expected_count", F.least(baseline, F.max(hits).over(url_window)))
        .withColumn(
            "excess",
            _anscombe_transform(hits) - _anscombe_transform(F.col("expected_count")),
        )
        .withColumn(
            "deviation",
            residual
            / F.greatest(
                F.median(F.abs(residual)).over(url_window) / _NORMAL_MAD, F.lit(1.0)
            ),
        )
        .filter(F.abs("deviation") >= threshold)
        .select(
            "url",
            ((hour + 1) * HOUR_MS).alias("window_end"),
            "hit_count",
            "expected_count",
            "deviation",
            F.when(residual > 0, "surge").otherwise("drop").alias("direction"),
        )
    )


def url_traffic_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect hourly surges and drops in each URL's traffic relative to its seasonal baseline."""
    return find_anomalies(read_requests(spark, data_dir))


def app_traffic_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect hourly surges and drops in each mobile app route's traffic relative to its seasonal baseline."""
    return find_anomalies(
        drop_nulls(read_table(spark, data_dir, "app_requests"), "url", "event_time_ms")
    )


def _hour_of_day() -> Column:
    return F.pmod("hour", F.lit(HOURS_PER_DAY)).cast("int")


def _get_covered_hours(hourly_counts: DataFrame) -> DataFrame:
    """Return site-wide ``hits`` (or null) per ``hour`` of the covered days, from the first to the last active hour."""
    hour = F.col("hour")
    day = F.col("day")
    hits = F.col("hits")

    def filter_active(periods: DataFrame) -> DataFrame:
        return periods.filter(
            hits
            >= _MIN_COVERAGE_RATIO
            * periods.agg(F.percentile(hits, 0.5, F.col("weight"))).scalar()
        )

    site_counts = materialize(
        hourly_counts.groupBy(hour).agg(F.sum("hit_count").alias("hits"))
    )
    # Weight each hour by sqrt(hits) so that neither many sparse hours nor a few spikes dominate the median.
    weighted_hours = site_counts.withColumns(
        {"day": floor_to(hour, HOURS_PER_DAY), "weight": F.ceil(F.sqrt(hits))}
    )
    covered_days = filter_active(
        weighted_hours.groupBy(day).agg(
            F.sum(hits).alias("hits"), F.sum("weight").alias("weight")
        )
    )
    first_hour, last_hour = (
        filter_active(weighted_hours)
        .join(covered_days, "day", "left_semi")
        .agg(F.min(hour), F.max(hour))
        .first()
    )
    all_hours = covered_days.select(
        F.explode(F.sequence(day, day + HOURS_PER_DAY - 1)).alias("hour")
    )
    return all_hours.filter(hour.between(first_hour, last_hour)).join(
        site_counts, "hour", "left"
    )


def _site_hourly_median(site_counts: DataFrame) -> Column:
    """Look up the site-wide median hits for a row's hour of day. Collects up to 24 values to the driver."""
    median_by_hour = dict(
        site_counts.groupBy(_hour_of_day()).agg(F.median("hits")).collect()
    )
    return F.lit([median_by_hour.get(hour) or 1.0 for hour in range(HOURS_PER_DAY)])[
        _hour_of_day()
    ]


def _fill_missing_hours(
    hourly_counts: DataFrame, site_counts: DataFrame, threshold: float
) -> DataFrame:
    """Return zero-filled counts over all covered hours for each URL with enough traffic to be anomalous.

    A URL's hit count and baseline both lie between 0 and its peak, and the deviation never exceeds the
    difference of their Anscombe transforms. URLs whose peak is less than ``threshold`` from 0 on that
    scale can therefore be pruned.
    """
    return (
        hourly_counts.groupBy("url")
        .agg(F.max("hit_count").alias("peak"))
        .filter(
            _anscombe_transform(F.col("peak")) - _anscombe_transform(F.lit(0))
            >= threshold
        )
        .withColumn("hours", site_counts.agg(F.collect_list("hour")).scalar())
        .select("url", F.explode("hours").alias("hour"))
        .join(hourly_counts, ["url", "hour"], "left")
        .fillna(0, ["hit_count"])
    )


def _anscombe_transform(count: Column) -> Column:
    """Apply the Anscombe transform, which gives Poisson counts a standard deviation of about 1."""
    return 2 * F.sqrt(count + 3 / 8)
