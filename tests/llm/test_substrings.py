import random

import pytest

from shopwatch.llm.substrings import remove_repeated_passages
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    make_documents,
    mutate_words,
    random_words,
)


def dedup_by_brute_force(texts, width):
    seen = set()
    for text in texts:
        words, removed = (text or "").encode().split(), set()
        for start in range(len(words) - width + 1):
            window = tuple(words[start : start + width])
            if window in seen:
                removed.update(range(start, start + width))
            seen.add(window)
        yield len(words), len(removed), [
            word for index, word in enumerate(words) if index not in removed
        ]


def make_overlapping_texts():
    """Build repeatedly edited copies, excerpts of varying length, periodic texts and two-word-vocabulary texts."""
    rng, texts = random.Random(5), [random_words(seed, 300) for seed in range(3)]
    for seed in range(60):
        source = rng.choice(texts)
        start = rng.randrange(len(source))
        with_excerpt = (
            random_words(100 + seed, 15)
            + source[start : start + rng.randint(15, 90)]
            + random_words(200 + seed, seed % 4)
        )
        texts += [mutate_words(source, seed, 3), with_excerpt]
    texts += [
        ["a"] * 500,
        ["a", "b", "c"] * 70,
        random_words(9, 25) * 3,
        *(random_words(seed, 1500, vocabulary=2) for seed in range(4)),
    ]
    rng.shuffle(texts)
    return [
        rng.choice([" ", "\n", " \t"]).join(words) for words in texts
    ] + EDGE_CASE_TEXTS * 2


@pytest.mark.parametrize("width, anchor", [(20, 8), (3, 1), (4, 4), (100, 2)])
def test_substring_dedup_matches_brute_force(spark, side_by_side, width, anchor):
    def check(width, anchor):
        texts = make_overlapping_texts()
        rows = collect_by_id(
            remove_repeated_passages(make_documents(spark, texts), width, anchor),
            "n_words",
            "n_removed",
            "text",
        )
        actual = [(*counts, (text or "").encode().split()) for *counts, text in rows]
        assert actual == list(dedup_by_brute_force(texts, width))

    side_by_side(check)


def test_preserves_whitespace_in_retained_text(spark):
    texts = ["a b c", " x  y a b c z\n", "v a b\nc w", "a b c  u a b c\n", "a b c"]
    result_df = remove_repeated_passages(make_documents(spark, texts), 3, 2)
    spans_df = result_df.select(
        "doc_id", "text", "removed_spans.start", "removed_spans.end"
    )
    assert collect_by_id(spans_df, "text", "start", "end") == [
        ("a b c", [], []),
        (" x  y z\n", [2], [5]),
        ("v\nw", [1], [4]),
        ("u", [0, 4], [3, 7]),
        ("", [0], [3]),
    ]
