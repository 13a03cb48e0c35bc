"""Test every operator and stage on nulls, empty and long texts, duplicates, column name conflicts and empty input."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

from corpus_pipeline import COLUMNS, STAGES
from shopwatch.llm.alignment import remove_shared_blocks
from shopwatch.llm.bpe import encode_documents
from shopwatch.llm.language import fit_languages, identify_languages
from shopwatch.llm.licenses import scan_licenses
from shopwatch.llm.minhash import find_near_duplicates
from shopwatch.llm.quality import apply_quality_rules
from shopwatch.llm.queries import tokenizer_path
from shopwatch.llm.sharding import shuffle_into_shards
from shopwatch.llm.substrings import remove_repeated_passages
from tests.llm.corpora import SCHEMA, line

TEXT = line("text", 40)
OTHER = line("other", 40)
LONG = line("long", 200_000)
# Synthetic rows: id, text, lang, source and n_chars.
ROWS = {
    "first": (1, TEXT, "en", "a", 5),
    "repeated": (1, TEXT, "en", "a", 5),
    "same_id": (1, OTHER, None, None, None),
    "copy": (2, TEXT, None, "a", 5),
    "no_id": (None, TEXT, "en", None, 5),
    "null": (3, None, "en", "a", None),
    "empty": (4, "", "en", "a", 0),
    "all_null": (None, None, None, None, None),
    "long": (-(2**63), LONG, "en", "a", 5),
}
CONFLICTING_COLUMNS = "doc _doc _found _value _bucket count salt bucket line host number start group tile a.b".split()

# Each entry is (operator, output column, expected values in ROWS order).
OPERATORS = {
    "language": (
        lambda docs: identify_languages(docs, fit_languages(docs)),
        "lang_pred",
        ["en", "en", "en", "en", "en", "und", "und", "und", "en"],
    ),
    "substrings": (remove_repeated_passages, "n_removed", [0, 0, 0, 40, 0, 0, 0, 0, 0]),
    "sharding": (lambda docs: shuffle_into_shards(docs, shards=1), "shard", [0] * 9),
    "alignment": (remove_shared_blocks, "n_removed_lines", [0, 0, 0, 1, 0, 0, 0, 0, 0]),
    "licenses": (scan_licenses, "n_words", [40, 40, 40, 40, 40, 0, 0, 0, 200_000]),
    "bpe": (
        lambda docs: encode_documents(docs, tokenizer_path()).withColumn(
            "ids", F.size("ids") > 0
        ),
        "ids",
        [True, True, True, True, True, False, False, False, True],
    ),
    "minhash": (
        find_near_duplicates,
        "component_id",
        [1, 1, 1, 1, None, 3, 4, None, -(2**63)],
    ),
    "quality": (
        apply_quality_rules,
        "kept",
        [True, True, True, True, True, False, False, False, True],
    ),
}
EXPECTED_RETAINED_ROWS = {
    "quality_rules": ROWS.keys() - {"null", "empty", "all_null"},
    "line_dedup": ROWS.keys() - {"copy"},
    "minhash_near_dedup": ROWS.keys() - {"copy", "repeated"},
    "substring_dedup": ROWS.keys() - {"copy"},
}


def make_edge_case_documents(spark, empty, *extra_columns):
    rows = [] if empty else [(*row, name) for name, row in ROWS.items()]
    docs = spark.createDataFrame(rows, f"{SCHEMA}, name STRING").coalesce(2)
    return docs.withColumns(
        {
            name: F.create_map(F.lit("own"), F.lit(1))
            for name in (*CONFLICTING_COLUMNS, *extra_columns)
        }
    )


@pytest.mark.parametrize("empty", [False, True])
@pytest.mark.parametrize("name", OPERATORS)
def test_operator_handles_edge_cases(spark, side_by_side, name, empty):
    def check(name, empty):
        operator, column, expected = OPERATORS[name]
        rows = operator(make_edge_case_documents(spark, empty, column)).collect()
        assert sorted((row["name"], row[column]) for row in rows) == (
            [] if empty else sorted(zip(ROWS, expected))
        )
        for row in rows:
            assert all(
                row[conflicting_column] == {"own": 1}
                for conflicting_column in CONFLICTING_COLUMNS
            )
            assert (
                row["name"] == "copy"
                or tuple(row[column] for column in COLUMNS) == ROWS[row["name"]]
            )

    side_by_side(check)


@pytest.mark.parametrize("empty", [False, True])
@pytest.mark.parametrize("name", dict(STAGES))
def test_stage_handles_edge_cases(spark, side_by_side, name, empty):
    def check(name, empty):
        result_df = dict(STAGES)[name](
            spark,
            make_edge_case_documents(spark, empty, "kept", "n_removed", "offset"),
            "unused",
        )
        if name == "packing":
            packed_counts = Counter(
                row.doc_id
                for row in result_df.filter("start = 0").select("doc_id").collect()
            )
            assert packed_counts == Counter(
                () if empty else (row[0] for row in ROWS.values())
            )
        else:
            assert result_df.dtypes == spark.createDataFrame([], SCHEMA).dtypes
            assert Counter(map(tuple, result_df.collect())) == Counter(
                () if empty else map(ROWS.get, EXPECTED_RETAINED_ROWS[name])
            )

    side_by_side(check)
