"""Tests for the ML queries: deterministic columns, accuracy on held-out rows, and data leakage."""

import math
import random
from collections import Counter, defaultdict
from itertools import islice

import numpy
import pandas
import pytest
from pyspark.sql import functions as F

from shopwatch.functions.time import HOUR_MS
from shopwatch.operators.models import fit_ridge_regression
from shopwatch.plans.items.forecast import forecast_views, item_view_forecast
from shopwatch.plans.items.recommendations import item_recommendations
from shopwatch.plans.items.views import read_views
from shopwatch.plans.logins import sql as logins
from shopwatch.plans.logins.scoring import login_attack_score
from shopwatch.plans.orders import sql as orders
from shopwatch.plans.orders.risk import order_timeout_risk
from shopwatch.plans.traffic import sql as traffic
from shopwatch.plans.traffic.anomalies import (
    app_traffic_anomalies,
    find_anomalies,
    url_traffic_anomalies,
)
from shopwatch.plans.traffic.clients import client_traffic_clusters
from shopwatch.plans.traffic.requests import read_requests
from tests.odd_data import START
from tests.support import assert_matches_sql, read_rows, collect_rows, write_feed

# The "odd" dataset is random, so only the sample datasets contain a learnable signal.
SAMPLES = ("sf0.01", "sf0.1")
parametrize_datasets = pytest.mark.parametrize("data", ["odd", *SAMPLES])


@pytest.fixture(scope="module")
def result_of(start_queries):
    queries = [
        item_view_forecast,
        item_recommendations,
        order_timeout_risk,
        login_attack_score,
        client_traffic_clusters,
        url_traffic_anomalies,
    ]
    return start_queries(queries, ["odd", *SAMPLES])


def read_stored_views(data_dir):
    rows = read_rows(data_dir, "behavior_events")
    views = [
        (row["user_id"], row["item_id"], row["event_time"])
        for row in rows
        if row["behavior"] == "pv"
    ]
    return [view for view in views if None not in view[1:]]


def area_under_curve(scores, labels):
    ranks = pandas.Series(scores).rank()[labels]
    positives = sum(labels)
    return (ranks.sum() - positives * (positives + 1) / 2) / (
        positives * (len(labels) - positives)
    )


@parametrize_datasets
def test_forecast_beats_last_hour_and_constant_baselines(result_of, data_dirs, data):
    hourly_views = Counter(
        (item, time // 3600) for _, item, time in read_stored_views(data_dirs[data])
    )
    last_hour = max(hour for _, hour in hourly_views)
    rows = collect_rows(result_of(item_view_forecast, data))
    assert [row[:4] for row in rows] == sorted(
        (item, (hour + 2) * 3_600_000, count, hourly_views[item, hour + 1])
        for (item, hour), count in hourly_views.items()
        if last_hour - 24 <= hour < last_hour
    )
    assert all(0 <= row[4] < math.inf for row in rows)
    if data in SAMPLES:
        previous, actual, forecast = numpy.log1p([row[2:] for row in rows]).T
        msle = numpy.mean((forecast - actual) ** 2)
        assert msle <= 0.8 * numpy.mean((previous - actual) ** 2)
        assert msle < actual.var()


def test_forecast_has_no_leakage_from_target_hour(spark, data_dirs):
    views = read_views(spark, data_dirs["sf0.01"])
    last_hour = (
        max(time for *_, time in read_stored_views(data_dirs["sf0.01"])) // 3600 * 3600
    )
    inflated_views = views.union(views.where(f"event_time >= {last_hour}"))
    before, after = (
        collect_rows(forecast_views(df), "item_id", "hour_end", "forecast")
        for df in (views, inflated_views)
    )
    assert [row[2] for row in after] == pytest.approx(
        [row[2] for row in before], abs=1e-6
    )


@parametrize_datasets
def test_recommendations_exclude_seen_items_and_beat_popularity_baseline(
    result_of, data_dirs, data
):
    views = [view for view in read_stored_views(data_dirs[data]) if view[0] is not None]
    cutoff = max(time for *_, time in views) - 86400
    seen = {(user, item) for user, item, time in views if time <= cutoff}
    held_out = {(user, item) for user, item, time in views if time > cutoff}
    viewer_counts = Counter(item for _, item in seen)
    popular_items = sorted(viewer_counts, key=lambda item: (-viewer_counts[item], item))
    baseline = {
        user: list(
            islice((item for item in popular_items if (user, item) not in seen), 10)
        )
        for user in {user for user, _ in seen}
    }

    user_recs = defaultdict(list)
    for user, rank, item, score in collect_rows(result_of(item_recommendations, data)):
        user_recs[user].append((-score, item))
        assert rank == len(user_recs[user]) and math.isfinite(score)
        assert item in viewer_counts and (user, item) not in seen
    for user, items in baseline.items():
        assert user_recs[user] == sorted(user_recs[user])
        assert (
            len({item for _, item in user_recs[user]})
            == len(user_recs[user])
            == len(items)
        )
    if data in SAMPLES:
        hits = sum(
            (user, item) in held_out
            for user in user_recs
            for _, item in user_recs[user]
        )
        assert hits > sum(
            (user, item) in held_out for user in baseline for item in baseline[user]
        )


@parametrize_datasets
def test_timeout_risk_meets_auc_threshold_and_is_calibrated(result_of, data_dirs, data):
    result = result_of(order_timeout_risk, data)
    assert_matches_sql(result.drop("risk"), orders.RISK_CASES, data_dirs[data])
    predictions = result.toArrow().to_pandas()
    assert predictions.risk.between(0, 1).all()
    if data in SAMPLES:
        assert area_under_curve(predictions.risk, predictions.timed_out) >= 0.58
        assert predictions.risk.mean() == pytest.approx(
            predictions.timed_out.mean(), abs=0.1
        )


@parametrize_datasets
def test_attack_scores_meet_auc_threshold_on_held_out_accounts(
    result_of, data_dirs, data
):
    result = result_of(login_attack_score, data)
    assert_matches_sql(result.drop("score"), logins.ACCOUNT_ROLES, data_dirs[data])
    accounts = result.toArrow().to_pandas()
    assert accounts.score.between(0, 1).all()
    if data in SAMPLES:
        held_out = accounts[accounts.data_role == "test"]
        # The AUC threshold depends on how many accounts per class are available for training and evaluation.
        min_auc = 0.9 if held_out.verdict.value_counts().min() >= 100 else 0.7
        assert (
            area_under_curve(held_out.score, held_out.verdict == "attacked") >= min_auc
        )


def test_held_out_labels_do_not_affect_attack_scores(spark, data_dirs, tmp_path):
    data_dir = data_dirs["sf0.01"]
    opposite_label = {"attacked": "benign", "benign": "attacked"}
    before = login_attack_score(spark, data_dir)
    held_out = {
        user for (user,) in collect_rows(before.where("data_role = 'test'"), "user_id")
    }
    flipped_reviews = [
        (seq, user, opposite_label.get(verdict) if user in held_out else verdict, time)
        for seq, user, verdict, time in map(
            dict.values, read_rows(data_dir, "account_reviews")
        )
    ]
    write_feed(tmp_path / "account_reviews.parquet", "account_reviews", flipped_reviews)
    (tmp_path / "login_events.parquet").symlink_to(f"{data_dir}/login_events.parquet")
    after = login_attack_score(spark, str(tmp_path))
    assert held_out
    assert dict(collect_rows(after, "user_id", "score")) == pytest.approx(
        dict(collect_rows(before, "user_id", "score"))
    )


@parametrize_datasets
def test_clients_are_near_their_cluster_centroid(result_of, data_dirs, data):
    result = result_of(client_traffic_clusters, data)
    assert_matches_sql(
        result.drop("cluster_no"), traffic.CLIENT_PROFILES, data_dirs[data]
    )
    clients = result.drop("ip").toArrow().to_pandas()
    assert set(clients.cluster_no) <= set(range(5))
    points = numpy.log1p(clients.drop(columns="cluster_no"))
    centroids = points.groupby(clients.cluster_no).mean()
    assigned_sq_dist = (
        (points.values - centroids.loc[clients.cluster_no].values) ** 2
    ).sum(axis=1)
    nearest_sq_dist = (
        ((points.values[:, None] - centroids.values) ** 2).sum(axis=2).min(axis=1)
    )
    assert numpy.mean(assigned_sq_dist <= nearest_sq_dist + 1e-9) >= 0.95
    if data in SAMPLES:
        assert (
            assigned_sq_dist.sum() <= 0.3 * ((points - points.mean()).values ** 2).sum()
        )


def test_detects_surge_and_drop_despite_daily_seasonality(spark):
    rng = random.Random(5)
    surge_hour = 27
    drop_hour = 62
    injected_hits = {("/news.html", surge_hour): 150, ("/index.html", drop_hour): 0}
    requests = []
    for url, base_rate in {
        "/index.html": 30,
        "/news.html": 10,
        "/help.html": 20,
    }.items():
        for hour in range(96):
            mean_hits = base_rate * (3 if 8 <= hour % 24 < 20 else 1)
            hits = injected_hits.get(
                (url, hour), round(rng.gauss(mean_hits, math.sqrt(mean_hits)))
            )
            requests += [
                (url, (START + hour * 3600 + rng.randrange(3600)) * 1000)
                for _ in range(hits)
            ]
    anomalies = find_anomalies(
        spark.createDataFrame(requests, "url STRING, event_time_ms BIGINT")
    )
    assert collect_rows(anomalies, "url", "window_end", "direction") == [
        ("/index.html", (START + (drop_hour + 1) * 3600) * 1000, "drop"),
        ("/news.html", (START + (surge_hour + 1) * 3600) * 1000, "surge"),
    ]


@parametrize_datasets
def test_anomalies_report_actual_hourly_hit_counts(result_of, data_dirs, data):
    requests = [
        row
        for row in read_rows(data_dirs[data], "access_events")
        if row["event_time_ms"] is not None
    ]
    hourly_hits = Counter(
        (row["url"], (row["event_time_ms"] // 3_600_000 + 1) * 3_600_000)
        for row in requests
    )
    anomalies = collect_rows(result_of(url_traffic_anomalies, data))
    assert anomalies
    for url, window_end, hits, expected, _, direction in anomalies:
        assert hits == hourly_hits[url, window_end]
        assert direction == ("surge" if hits > expected else "drop")


def test_isolated_requests_on_other_days_do_not_affect_anomalies(
    spark, result_of, data_dirs
):
    requests = read_requests(spark, data_dirs["sf0.1"]).select("url", "event_time_ms")
    isolated_requests = [
        ("/index.html", (START + days * 86_400) * 1000)
        for days in (-50, -30, -9, -2, 12)
    ]
    anomalies = find_anomalies(
        requests.union(spark.createDataFrame(isolated_requests, requests.schema))
    )
    assert collect_rows(anomalies) == collect_rows(
        result_of(url_traffic_anomalies, "sf0.1")
    )


def test_route_is_flagged_only_when_it_deviates_from_its_own_seasonality(
    spark, tmp_path
):
    hourly_hits = [("/api/ping", hour, 300) for hour in range(96)] + [
        ("/api/sync", hour, 200) for hour in (3, 27, 75)
    ]
    requests = [
        ((START + hour * 3600) * 1000, url)
        for url, hour, hits in hourly_hits
        for _ in range(hits)
    ]
    write_feed(
        tmp_path / "app_requests.parquet",
        "app_requests",
        [(seq, *row) for seq, row in enumerate(requests)],
    )
    anomalies = app_traffic_anomalies(spark, str(tmp_path))
    assert collect_rows(anomalies, "url", "window_end", "direction") == [
        ("/api/sync", (START + 52 * 3600) * 1000, "drop")
    ]


def test_ridge_regression_fits_single_example(spark):
    prediction = fit_ridge_regression(
        spark.range(1), [F.col("id"), F.col("id") + 1], F.lit(5), fallback=F.lit(-1)
    )
    assert spark.range(1).select(prediction).first()[0] == pytest.approx(5)


def test_timeout_risk_ignores_events_after_first_minute(
    spark, result_of, data_dirs, tmp_path
):
    before = collect_rows(result_of(order_timeout_risk, "sf0.01"))
    events = read_rows(data_dirs["sf0.01"], "order_events")
    create_counts = Counter(row[0] for row in before)
    time_by_seq = {row["seq"]: row["event_time"] for row in events}
    # For each order with one scored create event, add a failed payment and a cancellation exactly a minute later.
    future_events = [
        (-2 * seq - index, order_id, event_type, "", time_by_seq[seq] + 60)
        for order_id, seq, *_ in before
        if create_counts[order_id] == 1
        for index, event_type in enumerate(["pay_failed", "cancel"])
    ]
    write_feed(
        tmp_path / "order_events.parquet",
        "order_events",
        [tuple(row.values()) for row in events] + future_events,
    )
    after = collect_rows(order_timeout_risk(spark, str(tmp_path)))
    assert future_events and [row[-1] for row in after] == pytest.approx(
        [row[-1] for row in before]
    )


def test_detects_surge_that_dominates_total_traffic(spark):
    url_hours = spark.range(96).selectExpr(
        f"id * {HOUR_MS} AS event_time_ms", "explode(array('/a', '/b', '/c')) AS url"
    )
    hits_expr = f"if(url = '/a' AND event_time_ms = {50 * HOUR_MS}, 300000, 50)"
    anomalies = find_anomalies(
        url_hours.selectExpr("*", f"explode(sequence(1, {hits_expr}))")
    )
    assert collect_rows(anomalies, "url", "window_end", "direction") == [
        ("/a", 51 * HOUR_MS, "surge")
    ]
