import numpy
import pytest
from pyspark.sql import functions as F

from shopwatch.llm.embeddings import find_similar_vectors
from tests.llm.corpora import collect_by_id, reference_component_ids

SCHEMA = "vec_id BIGINT, embedding ARRAY<FLOAT>, label INT"


def l2_normalize(vectors):
    return vectors / numpy.linalg.norm(vectors, axis=-1, keepdims=True)


def random_vectors_at_cosine(vectors, cosine, draw):
    """For each unit vector, return a random unit vector with exactly the given cosine similarity to it."""
    noise = draw.normal(size=vectors.shape)
    orthogonal = l2_normalize(
        noise - (noise * vectors).sum(axis=1, keepdims=True) * vectors
    )
    return cosine * vectors + numpy.sqrt(1 - cosine**2) * orthogonal


def pairs_near_the_threshold(draw):
    base = l2_normalize(draw.normal(size=(1500, 32)))
    return numpy.vstack(
        [
            base,
            random_vectors_at_cosine(base[:1000], 0.931, draw),
            random_vectors_at_cosine(base[1000:], 0.929, draw),
        ]
    )


def floods(draw):
    """Generate a tight cluster, a loose cluster with only some similar pairs, exact duplicates and random vectors."""
    base = l2_normalize(draw.normal(size=(400, 32)))
    tight, loose, duplicates = (
        numpy.repeat(base[[row]], count, axis=0)
        for row, count in enumerate([400, 300, 100])
    )
    return numpy.vstack(
        [
            base,
            random_vectors_at_cosine(tight, 0.995, draw),
            random_vectors_at_cosine(loose, 0.96, draw),
            duplicates,
        ]
    )


@pytest.mark.parametrize(
    "make, settings, recall",
    [
        (pairs_near_the_threshold, {}, 1),
        (pairs_near_the_threshold, {"leaf_size": 16, "sample_size": 128}, 0.98),
        (floods, {"leaf_size": 64}, 0.999),
    ],
)
def test_recall_against_brute_force(spark, side_by_side, make, settings, recall):
    def check(make, settings, recall):
        rng = numpy.random.default_rng(1)
        vectors = rng.permutation(make(rng)).astype(numpy.float32)
        unit_vectors = l2_normalize(vectors.astype(float))
        adjacency = (unit_vectors @ unit_vectors.T >= 0.93) & ~numpy.eye(
            len(unit_vectors), dtype=bool
        )
        expected_ids = numpy.array(
            reference_component_ids(
                len(unit_vectors), numpy.argwhere(numpy.triu(adjacency)).tolist()
            )
        )
        df = spark.createDataFrame(
            [(index, vector, 7) for index, vector in enumerate(vectors.tolist())],
            SCHEMA,
        )
        result_df = find_similar_vectors(df.coalesce(3), **settings)
        n_links, component_ids, is_kept = numpy.array(
            collect_by_id(result_df, "n_links", "component_id", "kept", key="vec_id")
        ).T
        assert (
            n_links <= adjacency.sum(axis=1)
        ).all() and n_links.sum() >= recall * adjacency.sum()
        assert (expected_ids[component_ids] == expected_ids).all() and (
            component_ids == expected_ids
        ).mean() >= recall
        assert (is_kept == (component_ids == numpy.arange(len(unit_vectors)))).all()

    side_by_side(check)


@pytest.mark.parametrize("empty", [False, True])
def test_handles_edge_case_vectors(spark, side_by_side, empty):
    # Each case pairs an input row with its expected (n_links, component_id, kept).
    cases = [
        ((1, [1.0, 0.0], 1), (2, 1, True)),
        ((1, [1.0, 0.0], 1), (2, 1, True)),
        ((2, [1.0, 0.0], 1), (2, 1, False)),
        ((3, [3e38, 1e30], 1), (2, 1, False)),
        ((4, [1.0, 0.0], 2), (0, 4, True)),
        ((5, [1.0, 0.0, 0.0], 1), (0, 5, True)),
        ((None, [1.0, 0.0], 1), (0, None, True)),
    ]
    invalid_rows = [
        ([1.0, 0.0], None),
        (None, 1),
        ([], 1),
        ([0.0, -0.0], 1),
        ([1.0, None], 1),
    ]
    invalid_rows += [([1.0, float("nan")], 1), ([float("inf"), 0.0], 1)]
    cases += [
        ((vec_id, *row), (0, vec_id, True))
        for vec_id, row in enumerate(invalid_rows * 2, 10)
    ]

    def check(empty):
        selected_cases = [] if empty else cases
        df = spark.createDataFrame(
            [(*row, case_id) for case_id, (row, _) in enumerate(selected_cases)],
            f"{SCHEMA}, cell INT",
        )
        result_df = find_similar_vectors(
            df.coalesce(2).withColumns({name: F.lit("own") for name in ("doc", "kept")})
        )
        assert collect_by_id(
            result_df, "n_links", "component_id", "kept", "doc", key="cell"
        ) == [(*expected, "own") for _, expected in selected_cases]

    side_by_side(check)
