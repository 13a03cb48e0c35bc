"""Personalized recommendations: popular items that a user has not viewed, weighted by category affinity."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopwatch.functions.time import HOUR_MS, floor_div, seconds_to_millis, to_seconds
from shopwatch.operators.ordering import following, previous, scan, sum_before
from shopwatch.operators.ranking import check_top_n, top_n
from shopwatch.operators.skew import salted_lookup_join, with_group_totals
from shopwatch.operators.windows import Measure
from shopwatch.plans.items.views import read_views
from shopwatch.session import materialize, repartition_by_size
from shopwatch.sources.feeds import drop_nulls

# Items are ranked in one list per category and one overall list. These sentinels are outside the category ID range.
_NO_CATEGORY, _ALL_ITEMS = 2**32, 2**32 + 1
# Prior strength: category affinity outweighs overall popularity once it is based on about this many items.
_PRIOR_ITEMS = 10.0


def recommend_items(views: DataFrame, top: int = 10) -> DataFrame:
    """Return each user's ``top`` unseen items by ``score``, chosen from all items in ``views``.

    The score is the item's popularity, boosted by the user's category affinity. Items in a category
    therefore have the same order for every user, and the exact top N is among the highest-ranked unseen
    items in the user's categories and the overall list. No other user-item pairs are scored.
    """
    check_top_n(top)
    views = materialize(
        views.select(
            "user_id",
            "item_id",
            F.coalesce(F.col("category_id").cast("bigint"), F.lit(_NO_CATEGORY)).alias(
                "category"
            ),
            floor_div(seconds_to_millis("event_time"), 6 * HOUR_MS).alias("period"),
        ).distinct()
    )
    popularity_lists = materialize(_popularity_lists(views))
    ranks_by_item = popularity_lists.groupBy("item_id").agg(
        F.collect_list(F.struct("list", "rank")).alias("ranks")
    )
    user_items = views.select("user_id", "item_id").distinct()
    seen_ranks = salted_lookup_join(
        user_items, ranks_by_item, ["item_id"], "user_id", views.count()
    ).select("user_id", F.inline("ranks"))
    unseen_ranks = materialize(_first_unseen(materialize(seen_ranks), top))
    row_count = unseen_ranks.count()
    candidates = salted_lookup_join(
        unseen_ranks, popularity_lists, ["list", "rank"], "user_id", row_count
    )

    # A single viewed item in a category may be noise, so down-weight the first few.
    affinity = F.when(F.col("list") == _ALL_ITEMS, 0.0).otherwise(
        F.col("seen") ** 2 / (F.col("seen") + 1.5)
    )
    score = F.col("popularity") * (
        affinity / F.col("list_total") + _PRIOR_ITEMS / F.col("all_total")
    )
    # A user has at most `top` candidates per list, so one task can deduplicate and rank them without another shuffle.
    user_candidates = repartition_by_size(
        candidates.select("user_id", "item_id", score.alias("score")),
        row_count,
        "user_id",
    )
    scored = user_candidates.groupBy("user_id", "item_id").agg(
        F.max("score").alias("score")
    )
    return top_n(scored, ["user_id"], "item_id", "score", top).select(
        "user_id", "place", "item_id", "score"
    )


def item_recommendations(
    spark: SparkSession, data_dir: str, hold_out: str = "1 day"
) -> DataFrame:
    """Recommend 10 unseen items per user, reserving the final ``hold_out`` period for evaluation."""
    views = drop_nulls(read_views(spark, data_dir), "user_id")
    latest_time = views.agg(F.max("event_time")).first()[0] or 0
    return recommend_items(
        views.filter(F.col("event_time") <= latest_time - to_seconds(hold_out))
    )


def _popularity_lists(views: DataFrame) -> DataFrame:
    """Assign each item a 1-based popularity ``rank`` in its main category's ``list`` and in the overall list."""
    # Summing the square roots of per-period viewer counts favours sustained interest over short spikes.
    damped_counts = (
        views.groupBy("item_id", "period", "category")
        .agg(F.count("*").alias("viewers"))
        .groupBy("item_id", "category")
        .agg(F.sum(F.round(F.sqrt("viewers") * 100).cast("bigint")).alias("roots"))
    )
    items = materialize(
        damped_counts.groupBy("item_id").agg(
            (F.sum("roots") * F.sum("roots")).alias("popularity"),
            F.max(F.struct("roots", "category"))["category"].alias("category"),
        )
    )
    total_popularity = F.sum(F.col("popularity").cast("double"))
    entries = items.select(
        "item_id",
        "popularity",
        (-F.col("popularity")).alias("descending"),
        F.explode(F.array("category", F.lit(_ALL_ITEMS))).alias("list"),
    )
    entries = materialize(
        with_group_totals(
            entries, ["list"], "item_id", list_total=Measure(total_popularity, F.sum)
        )
    )
    ranked = scan(
        entries, ["list"], ["descending", "item_id"], {"ahead": sum_before(F.lit(1))}
    )
    return ranked.select(
        "list",
        (F.col("ahead") + 1).alias("rank"),
        "item_id",
        "popularity",
        "list_total",
        F.lit(items.agg(total_popularity).first()[0]).cast("double").alias("all_total"),
    )


def _first_unseen(seen_ranks: DataFrame, top: int) -> DataFrame:
    """Return the first ``top`` ranks per user and list that are not in ``seen_ranks``, with the count of seen ranks.

    Ranks are generated from the gaps between seen ranks, so users who have viewed most items need no special case.
    """
    keys, rank = ["user_id", "list"], F.col("rank")
    sentinel_rows = seen_ranks.groupBy(*keys).agg(
        F.lit(0).cast("bigint").alias("rank"), F.count("*").alias("seen")
    )
    scan_columns = {
        "next_seen": following(rank),
        "seen_so_far": sum_before(F.lit(1)),
        "seen_in_list": previous(F.col("seen")),
    }
    gaps = scan(
        seen_ranks.unionByName(sentinel_rows, allowMissingColumns=True),
        keys,
        ["rank"],
        scan_columns,
    )
    gap_end = F.least(F.col("next_seen") - 1, F.col("seen_so_far") + top)
    return gaps.filter(rank < gap_end).select(
        *keys,
        F.coalesce("seen", "seen_in_list").alias("seen"),
        F.explode(F.sequence(rank + 1, gap_end)).alias("rank")
    )
