"""Duplicate rows with the same id and text are treated as one document and processed once."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

from shopwatch.llm.alignment import remove_shared_blocks
from shopwatch.llm.documents import get_comparable_documents
from shopwatch.llm.minhash import find_near_duplicates
from shopwatch.llm.quality import apply_quality_rules
from shopwatch.llm.substrings import remove_repeated_passages
from tests.llm.corpora import make_documents, line

REPEATS = 4000
PASSAGE = line("passage", 100)
# Each entry is (operator, output column, expected values for four near-duplicates).
OPERATORS = {
    "alignment": (remove_shared_blocks, "n_removed_lines", [0, 1, 1, 1]),
    "minhash": (find_near_duplicates, "component_id", [0, 0, 0, 0]),
    "quality": (apply_quality_rules, "n_removed_lines", [1, 1, 1, 1]),
    "substrings": (remove_repeated_passages, "n_removed", [0, 100, 100, 100]),
}


@pytest.mark.parametrize("name", OPERATORS)
def test_duplicate_rows_get_the_same_result(spark, side_by_side, name):
    def check(name):
        operator, column, expected = OPERATORS[name]
        docs = make_documents(spark, [f"{PASSAGE}\nending{i}" for i in range(4)])
        duplicated_df = docs.withColumn(
            "copy", F.explode(F.sequence(F.lit(1), F.lit(REPEATS)))
        )
        actual = Counter(
            map(tuple, operator(duplicated_df).select("doc_id", column).collect())
        )
        assert actual == dict.fromkeys(enumerate(expected), REPEATS)

    side_by_side(check)


def test_deduplicates_on_both_id_and_text(spark):
    docs = make_documents(spark, ["one", "two"])
    rows = get_comparable_documents(
        docs.union(docs).union(make_documents(spark, ["other", "two"]))
    ).collect()
    assert sorted((row.doc.id, row.text) for row in rows) == [
        (0, b"one"),
        (0, b"other"),
        (1, b"two"),
    ]
