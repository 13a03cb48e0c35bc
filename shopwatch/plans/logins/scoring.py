"""Account risk scoring that distinguishes attacks from benign login failures."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopwatch.functions.time import to_seconds
from shopwatch.operators.models import fit_logistic_regression
from shopwatch.operators.skew import with_group_totals
from shopwatch.operators.windows import Measure
from shopwatch.plans.logins.failures import (
    failed,
    find_warnings,
    read_attempts,
    is_success,
)
from shopwatch.session import materialize
from shopwatch.sources.feeds import drop_nulls, read_table

ATTACKED, BENIGN = "attacked", "benign"


def get_latest_verdicts(account_reviews: DataFrame) -> DataFrame:
    """Return each user's latest attacked or benign ``verdict`` and its ``review_time``."""
    return (
        account_reviews.filter(F.col("verdict").isin(ATTACKED, BENIGN))
        .groupBy("user_id")
        .agg(F.max(F.struct("review_time", "seq", "verdict")).alias("latest"))
        .select("user_id", "latest.review_time", "latest.verdict")
    )


def build_account_features(login_events: DataFrame) -> DataFrame:
    """Build non-negative per-user features from login failures and their source IPs.

    An IP is "foreign" to a user who has never logged in successfully from it. Owners tend to fail from
    their usual IPs, while attackers use foreign IPs that also have failures on other accounts.
    """
    failures = F.col("failures")
    successes = F.col("successes")
    user_ip_counts = materialize(
        drop_nulls(login_events, "user_id")
        .groupBy("user_id", F.coalesce("ip", F.lit("")).alias("ip"))
        .agg(
            F.count_if(failed()).alias("failures"),
            F.count_if(is_success()).alias("successes"),
            F.count("*").alias("attempts"),
        )
    )
    has_ip = F.col("ip") != ""
    is_foreign_ip = has_ip & (failures > 0) & (successes == 0)
    with_reputation = with_group_totals(
        user_ip_counts,
        ["ip"],
        "user_id",
        ip_victims=Measure(F.count_if(is_foreign_ip), F.sum),
        ip_users=Measure(F.count("*"), F.sum),
    )
    ip_risk = F.col("ip_victims") / (F.col("ip_users") + 1)
    return with_reputation.groupBy("user_id").agg(
        F.sum(failures).alias("failures"),
        F.sum(successes).alias("successes"),
        F.sum(F.col("attempts") - failures - successes).alias("other_attempts"),
        F.count_if(failures > 0).alias("failing_addresses"),
        F.count_if(is_foreign_ip).alias("foreign_addresses"),
        F.sum(F.when(is_foreign_ip, failures).otherwise(0)).alias("foreign_failures"),
        F.max(F.when(failures > 0, ip_risk).otherwise(0)).alias("worst_address"),
        F.sum(failures * ip_risk).alias("hostile_failures"),
        F.sum(successes * ip_risk).alias("hostile_successes"),
    )


def login_attack_score(
    spark: SparkSession, data_dir: str, test_period: str = "1 day"
) -> DataFrame:
    """Score each account's attack probability with a model trained on the latest analyst verdicts.

    Verdicts from the final ``test_period`` are held out from training so the scores can be evaluated.
    """
    reviews = read_table(spark, data_dir, "account_reviews")
    latest_review_time = reviews.agg(F.max("review_time")).first()[0] or 0
    data_split = (
        F.when(F.col("verdict").isNull(), "unlabelled")
        .when(
            F.col("review_time") > latest_review_time - to_seconds(test_period), "test"
        )
        .otherwise("train")
    )
    features = build_account_features(read_table(spark, data_dir, "login_events"))
    accounts = materialize(
        features.join(get_latest_verdicts(reviews), "user_id", "left").withColumn(
            "data_role", data_split
        )
    )
    feature_columns = [F.log1p(name) for name in features.columns if name != "user_id"]
    score = fit_logistic_regression(
        accounts.filter(F.col("data_role") == "train"),
        feature_columns,
        F.col("verdict") == ATTACKED,
    )
    return accounts.select("user_id", "verdict", "data_role", score.alias("score"))


def login_bound_sweep(
    spark: SparkSession, data_dir: str, bounds: Sequence[int] = (1, 2, 5, 10, 30, 60)
) -> DataFrame:
    """Evaluate the consecutive failure rule at several time bounds to tune its threshold.

    For each bound in seconds, warned users are counted by analyst verdict. ``attacked_share`` is
    the precision: the fraction of warned users with a verdict who were attacked.
    """
    gap = F.col("last_fail_time") - F.col("first_fail_time")
    warned_users = (
        find_warnings(read_attempts(spark, data_dir), f"{max(bounds)} seconds")
        .groupBy("user_id")
        .agg(F.array(*[F.count_if(gap < bound) for bound in bounds]).alias("warnings"))
        .join(
            get_latest_verdicts(read_table(spark, data_dir, "account_reviews")),
            "user_id",
            "left",
        )
    )
    warning_counts = F.col("warnings")
    verdict = F.col("verdict")
    metrics_per_bound = [
        F.struct(
            F.lit(bound).alias("bound_seconds"),
            F.coalesce(F.sum(warning_counts[index]), F.lit(0)).alias("warning_count"),
            F.count_if(warning_counts[index] > 0).alias("warned_users"),
            F.count_if((warning_counts[index] > 0) & (verdict == ATTACKED)).alias(
                "attacked_users"
            ),
            F.count_if((warning_counts[index] > 0) & (verdict == BENIGN)).alias(
                "benign_users"
            ),
        )
        for index, bound in enumerate(bounds)
    ]
    return (
        warned_users.agg(F.array(*metrics_per_bound).alias("per_bound"))
        .select(F.inline("per_bound"))
        .withColumn(
            "attacked_share",
            F.try_divide(
                "attacked_users", F.col("attacked_users") + F.col("benign_users")
            ),
        )
    )
