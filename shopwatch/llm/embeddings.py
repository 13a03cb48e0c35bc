"""Near-duplicate embedding detection by searching the leaves of a random-projection forest.

Trees are built a few levels per pass: each oversized cell chooses its next splits from a bounded
sample, and all its vectors are then routed to child cells. No task or broadcast holds a whole tree.
Leaves are searched in tiles, which emit sums and spanning forests rather than pairs. Below
the top levels, trees are built and searched sequentially, so local disks hold the replicated
vectors of only one tree at a time, regardless of the number of trees.
"""

from functools import partial, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import FloatType

from shopwatch.llm.components import connected_components
from shopwatch.llm.documents import DOC_TYPE, join_findings
from shopwatch.llm.spill_trees import NO_CORE, Forest
from shopwatch.llm.steps import Store, salted_join, working_tables
from shopwatch.llm.tasks import map_to_struct, map_groups
from shopwatch.llm.tiles import assign_tiles
from shopwatch.session import materialize

_VECTORS_PER_TASK = 1000


def find_similar_vectors(
    vectors: DataFrame,
    min_cosine: float = 0.93,
    trees: int = 8,
    leaf_size: int = 512,
    spill: float = 0.35,
    sample_size: int = 2048,
    seed: int = 0,
) -> DataFrame:
    """Cluster near-duplicate vectors, adding ``n_links``, ``component_id`` and ``kept`` columns.

    The input requires ``vec_id``, ``embedding`` and ``label``. Two vectors with the same label and
    dimension are linked if they share a leaf and their double-precision cosine similarity is at least
    ``min_cosine``; exact duplicates are always linked. ``n_links`` counts a vector's links.
    Each connected component is identified by its smallest id, and that vector is marked ``kept``.

    Vectors within ``spill`` times the link distance of a split are routed to both sides. Splits are chosen
    from about ``sample_size`` vectors per cell, but every vector is indexed, and a leaf that cannot be split
    down to ``leaf_size`` is still searched exhaustively. Increasing ``trees`` or ``spill`` improves recall.

    A row is kept with no links if its id or label is null, or its vector is null, empty, all zeros or
    contains a null or non-finite value. Duplicate rows count as one vector and get the same result.
    Empty input yields empty output. Input columns are preserved unless an output column has the same name.
    """
    if not 0 < min_cosine < 1:
        raise ValueError("min_cosine must lie between 0 and 1")
    if spill < 0 or min(trees, leaf_size) < 1 or sample_size < 64:
        raise ValueError(
            "trees and leaf_size must be at least 1, spill at least 0, and sample_size at least 64"
        )
    is_float = vectors.schema["embedding"].dataType.elementType == FloatType()
    forest = Forest(
        min_cosine,
        trees,
        leaf_size,
        spill,
        sample_size,
        "float32" if is_float else "float64",
    )
    join_key = F.struct(
        F.col("vec_id").cast("bigint").alias("id"),
        F.hash("label", "embedding").alias("version"),
    )
    is_finite = F.forall("embedding", lambda x: F.abs(x) < float("inf"))
    is_valid = (
        F.col("vec_id").isNotNull()
        & F.col("label").isNotNull()
        & is_finite
        & F.exists("embedding", lambda x: x != 0)
    )
    packed = vectors.filter(is_valid).select(
        join_key.alias("doc"),
        F.xxhash64(F.lit(seed), "label", F.size("embedding")).alias("cell"),
        map_to_struct(forest.pack, "vector BINARY", F.col("embedding"))["vector"].alias(
            "vector"
        ),
    )

    with working_tables(vectors.sparkSession, "forest") as store:
        points, content_keys = _deduplicate_vectors(packed, store)
        findings = materialize(
            salted_join(
                content_keys,
                _link_similar_vectors(points, forest, store),
                "content",
                "doc",
                counts=points,
            ).select(
                "doc",
                "n_links",
                F.col("root.id").alias("component_id"),
                (F.col("doc") == F.col("root")).alias("kept"),
            )
        )

    def add_result_columns(joined: DataFrame, result: Column) -> DataFrame:
        defaults = {
            "n_links": F.lit(0),
            "component_id": F.col("vec_id"),
            "kept": F.lit(True),
        }
        return joined.withColumns(
            {name: F.coalesce(result[name], value) for name, value in defaults.items()}
        )

    return join_findings(vectors, findings, add_result_columns, join_key)


def _deduplicate_vectors(
    packed: DataFrame, store: Store
) -> tuple[DataFrame, DataFrame]:
    """Return the first ``doc`` and vector ``count`` per ``content`` key, and the doc-to-content mapping."""
    with working_tables(packed.sparkSession, "vectors") as temp_store:
        hashed = temp_store(
            packed.withColumn(
                "content", F.struct("cell", F.unhex(F.md5("vector")).alias("digest"))
            )
        )
        points = (
            hashed.distinct()
            .groupBy("content")
            .agg(
                F.min(F.struct("doc", "cell", "vector")).alias("first"),
                F.count("*").alias("count"),
            )
        )
        return store(points.select("content", "count", "first.*")), store(
            hashed.select("doc", "content").distinct()
        )


def _link_similar_vectors(points: DataFrame, forest: Forest, store: Store) -> DataFrame:
    """Return the per-vector ``n_links`` and the component ``root`` for each ``content`` key."""
    leaves, tree_ids = _assign_leaves(points, forest, store)
    weighted_points = points.select("doc", F.col("count").alias("weight"), "vector")
    tiled_points = store(
        weighted_points.join(_assign_tree_tiles(leaves, forest, store), "doc")
    )
    tree_links = [
        store(_search_tree(tiled_points, tree_id, forest)) for tree_id in tree_ids
    ]

    core_members = (
        leaves.filter(F.col("core") != NO_CORE).select("doc", "core").distinct()
    )
    core_points = core_members.join(
        points.select("doc", F.col("count").alias("own")), "doc"
    )
    core_stats = core_points.groupBy("core").agg(
        F.min("doc").alias("peer"),
        F.sum("own").alias("all"),
        F.count("*").alias("count"),
    )
    core_links = salted_join(core_points, core_stats, "core", "doc").selectExpr(
        "doc AS node", "`all` - own AS weight", "peer"
    )

    links = store(reduce(DataFrame.union, tree_links, core_links))
    weights = links.groupBy("node").agg(F.sum("weight").alias("weight"))
    return (
        points.select(F.col("doc").alias("node"), "content", "count")
        .join(weights, "node", "left")
        .join(connected_components(links, store), "node", "left")
        .select(
            "content",
            (F.coalesce("weight", F.lit(0)) + F.col("count") - 1).alias("n_links"),
            F.coalesce("root", "node").alias("root"),
        )
    )


def _assign_leaves(
    points: DataFrame, forest: Forest, store: Store
) -> tuple[DataFrame, list[int]]:
    """Build the trees and return the (``doc``, ``core``, ``tree``, ``leaf``) assignments and the tree ids."""
    top_cells = _descend(
        points.withColumn("core", F.lit(NO_CORE).cast("bigint")),
        forest,
        store,
        is_root=True,
    )
    assignments = [top_cells]
    tree_status = sorted(top_cells.groupBy("tree").agg(F.every("is_leaf")).collect())
    for tree_id, finished in tree_status:
        routed = top_cells.filter(F.col("tree") == tree_id)
        while not finished:
            members = routed.filter("NOT is_leaf").join(
                points.select("doc", "vector"), "doc"
            )
            routed = _descend(members, forest, store, is_root=False).withColumn(
                "tree", F.lit(tree_id)
            )
            assignments.append(routed)
            finished = routed.filter("NOT is_leaf").isEmpty()
    leaves = (
        reduce(DataFrame.union, assignments)
        .filter("is_leaf")
        .withColumnRenamed("cell", "leaf")
    )
    return leaves, [tree_id for tree_id, _ in tree_status]


def _descend(
    members: DataFrame, forest: Forest, store: Store, is_root: bool
) -> DataFrame:
    """Route each ``doc`` a few levels down from its ``cell`` to one or more descendant cells."""
    size = F.col("size")
    members = members.select("cell", "doc", "core", "vector")
    num_tasks = F.ceil(size / _VECTORS_PER_TASK)
    with working_tables(members.sparkSession, "cells") as temp_store:
        cell_sizes = temp_store(
            members.groupBy("cell").count().withColumn("size", F.col("count"))
        )
        with_size = temp_store(
            salted_join(members, cell_sizes, "cell", "doc").select(
                "cell", "size", "doc", "core", "vector"
            )
        )
        sample = with_size.filter(
            (size > forest.leaf_size)
            & (F.pmod(F.xxhash64("cell", "doc"), size) < forest.sample_size)
        )
        plan_splits = partial(forest.plan, is_root)
        plans = map_groups(
            sample,
            "cell",
            ["doc"],
            plan_splits,
            "cell BIGINT, size BIGINT, plan STRING",
        )
        member_groups = with_size.withColumn(
            "task", F.pmod(F.xxhash64("doc"), num_tasks)
        ).groupBy("cell", "task")
        plan_groups = plans.withColumn(
            "task", F.explode(F.sequence(F.lit(0), num_tasks - 1))
        ).groupBy("cell", "task")
        schema = (
            f"tree BIGINT, cell BIGINT, is_leaf BOOLEAN, doc {DOC_TYPE}, core BIGINT"
        )
        return store(
            member_groups.cogroup(plan_groups).applyInArrow(
                lambda group, plan: forest.route(group, plan), schema
            )
        )


def _assign_tree_tiles(leaves: DataFrame, forest: Forest, store: Store) -> DataFrame:
    """Return each ``doc`` with its tile assignments (``seats``) across all trees, without shuffling vectors."""
    group_key = (
        F.when(F.col("core") != NO_CORE, F.col("core"))
        .otherwise(F.xxhash64("doc"))
        .alias("kin")
    )
    tiles = assign_tiles(
        leaves.select("leaf", "tree", "doc", group_key),
        "leaf",
        "kin",
        store,
        forest.leaf_size * 3 // 2,
    )
    return tiles.groupBy("doc", "kin").agg(
        F.collect_list(F.struct("tree", "tile.*", "slice")).alias("seats")
    )


def _search_tree(tiled_points: DataFrame, tree_id: int, forest: Forest) -> DataFrame:
    """Return the links found in one tree, excluding those already found in earlier trees."""
    earlier_leaves = F.expr(
        "array_distinct(filter(seats, seat -> (seat.tree, seat.leaf) < (tree, leaf)).leaf)"
    )
    schema = f"node {DOC_TYPE}, weight BIGINT, peer {DOC_TYPE}"
    return (
        tiled_points.select(
            "*",
            F.inline(
                F.filter("seats", lambda assignment: assignment["tree"] == tree_id)
            ),
        )
        .withColumn("earlier_leaves", earlier_leaves)
        .drop("seats", "tree")
        .groupBy("leaf", "low", "high")
        .applyInArrow(lambda tile: forest.search(tile), schema)
    )
