"""Test the queries and the pipeline on the sample corpus."""

import hashlib
from pathlib import Path

import duckdb
import pytest
from pyspark import TaskContext
from tokenizers import Tokenizer

import corpus_pipeline
from shopwatch.llm import queries, sql
from shopwatch.llm.steps import working_tables
from shopwatch.llm.tasks import map_rows
from shopwatch.session import get_shared_dir
from tests.llm.corpora import collect_by_id
from tests.llm.test_packing import assert_packed
from tests.support import assert_same_rows, collect_rows

STATEMENTS = {
    queries.embedding_near_dedup: sql.SIMILAR_VECTOR_GROUPS,
    queries.substring_dedup: sql.REPEATED_PASSAGES,
    queries.minhash_near_dedup: sql.NEAR_DUPLICATE_GROUPS,
    queries.quality_rules: sql.QUALITY_VERDICTS,
}


@pytest.mark.parametrize("query", STATEMENTS)
def test_query_matches_reference_sql(spark, side_by_side, sample_dir, query):
    def check(query):
        with duckdb.connect(config={"threads": 2}) as conn:
            for table in ("documents", "embeddings"):
                conn.read_parquet(f"{sample_dir}/{table}.parquet").create_view(table)
            expected = conn.sql(STATEMENTS[query])
            result_df = query(spark, sample_dir)
            assert result_df.columns == expected.columns
            assert_same_rows(collect_rows(result_df), expected.fetchall())

    side_by_side(check)


def test_token_digests_match_reference_tokenizer(spark, sample_dir):
    tokenizer = Tokenizer.from_file(queries.tokenizer_path().removeprefix("file://"))
    expected = []
    for text in collect_by_id(queries.read_documents(spark, sample_dir), "text"):
        ids = tokenizer.encode(text, add_special_tokens=False).ids
        texts = " ".join(map(str, ids)), tokenizer.decode(
            ids, skip_special_tokens=False
        )
        expected.append(
            (len(ids), *(hashlib.sha256(text.encode()).hexdigest() for text in texts))
        )
    assert (
        collect_by_id(
            queries.bpe_round_trip(spark, sample_dir),
            "n_tokens",
            "ids_sha256",
            "decoded_sha256",
        )
        == expected
    )


def test_each_stage_consumes_previous_stage_output(spark, sample_dir, tmp_path):
    chunks = corpus_pipeline.run(spark, sample_dir, str(tmp_path)).collect()
    original = previous = {
        row.doc_id: row.text
        for row in queries.read_documents(spark, sample_dir).collect()
    }
    for name, _ in corpus_pipeline.STAGES[:-1]:
        rows = spark.read.parquet(str(tmp_path / name)).collect()
        for row in rows:
            previous_words = iter(previous[row.doc_id].split())
            assert row.n_chars == len(row.text) and all(
                word in previous_words for word in row.text.split()
            )
        previous = {row.doc_id: row.text for row in rows}
    assert len(set(previous.values())) == len(previous) < len(original)
    assert len(previous.items() & original.items()) > len(original) / 2
    assert assert_packed(chunks, previous.items(), 4096) > 0.95


def test_working_tables_tolerate_task_retries_and_are_cleaned_up(spark):
    def fail_once(rows):
        yield from rows
        if TaskContext.get().attemptNumber() == 0:
            raise OSError("a failure made up for the test")

    with working_tables(spark, "short_lived") as materialize:
        materialized_df = materialize(
            map_rows(spark.range(50).repartition(2), fail_once, "id BIGINT")
        )
        assert collect_rows(materialized_df) == [(i,) for i in range(50)]
        assert list(Path(get_shared_dir(spark)).glob("short_lived-*"))
    assert not list(Path(get_shared_dir(spark)).glob("short_lived-*"))
