import random
from itertools import combinations, pairwise

import numpy
import pytest

from shopwatch.llm.components import connected_components
from shopwatch.llm.minhash import MinHash, find_near_duplicates
from shopwatch.llm.steps import working_tables
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    make_documents,
    mutate_words,
    random_words,
    reference_component_ids,
)


def groups_by_brute_force(texts, percent):
    words = [(text or "").encode().lower().split() for text in texts]
    shingle_sets = [
        {
            tuple(text[start : start + 5])
            for start in range(max(len(text) - 4, bool(text)))
        }
        for text in words
    ]
    edges = [
        (left_id, right_id)
        for (left_id, a), (right_id, b) in combinations(enumerate(shingle_sets), 2)
        if a and 100 * (overlap := len(a & b)) >= percent * (len(a) + len(b) - overlap)
    ]
    roots = reference_component_ids(len(texts), edges)
    return [
        (len(shingles), root, root == doc_id)
        for doc_id, (shingles, root) in enumerate(zip(shingle_sets, roots))
    ]


def make_near_duplicates():
    """Build large duplicate clusters, a cluster spanning the threshold, a chain of edits, and boundary pairs."""
    texts = [random_words("exact", 50)] * 300 + [
        mutate_words(random_words("flood", 200), seed, 1) for seed in range(300)
    ]
    texts += [
        mutate_words(random_words("loose", 150), seed, 1 + seed % 4)
        for seed in range(120)
    ]
    texts.append(random_words("chain", 100))
    for seed in range(40):
        texts.append(mutate_words(texts[-1], seed, 1))
    for seed, n_shingles in enumerate([79, 80, 84, 85]):
        texts += [random_words(seed, 104), random_words(seed, n_shingles + 4)]
    texts = (
        [" ".join(words) for words in texts]
        + ["A b", "a\nB", "É", "é"]
        + EDGE_CASE_TEXTS * 2
    )
    random.Random(2).shuffle(texts)
    return texts


@pytest.mark.parametrize("percent, block_size", [(85, 1000), (85, 8), (80, 30)])
def test_near_duplicate_groups_match_brute_force(
    spark, side_by_side, percent, block_size
):
    def check(percent, block_size):
        texts = make_near_duplicates()
        result_df = find_near_duplicates(
            make_documents(spark, texts), percent, block_size=block_size
        )
        assert collect_by_id(
            result_df, "n_shingles", "component_id", "kept"
        ) == groups_by_brute_force(texts, percent)

    side_by_side(check)


def test_signature_match_rate_has_binomial_mean_and_std():
    minhash = MinHash(80, 5, 32, 6, seed=0)
    match_rates = []
    for seed in range(300):
        left, right = (
            minhash.signature(
                minhash.shingles(" ".join(random_words(seed, n)).encode())
            )
            for n in (104, 84)
        )
        match_rates.append(numpy.mean([a == b for a, b in zip(left, right)]))
    assert numpy.mean(match_rates) == pytest.approx(0.8, abs=0.01)
    assert numpy.std(match_rates) == pytest.approx((0.8 * 0.2 / 192) ** 0.5, rel=0.15)


def test_connected_components_of_path_and_star_graphs(spark):
    edges = [
        *pairwise(random.Random(4).sample(range(100), 100)),
        *((700, leaf) for leaf in range(100, 700)),
        (701, 701),
    ]
    with working_tables(spark, "test") as materialize:
        actual = connected_components(
            spark.createDataFrame(edges, "node INT, peer INT"), materialize
        ).collect()
    assert sorted(actual) == [
        (node, root)
        for node, root in enumerate(reference_component_ids(702, edges))
        if node != root
    ]
