"""Turn raw documents into packed training sequences: quality filtering, three deduplication stages, and packing.

Each stage takes ``(spark, docs, sf_dir)``. All but the last return only the five columns of ``documents``;
``n_chars`` is recomputed when a text is shortened. A stage drops a document only for the reasons
in its docstring. Nulls in other columns pass through, long texts are never truncated, and empty
input produces empty output. Ties are broken by the smaller ``doc_id``.

    spark-submit corpus_pipeline.py DATA_DIR OUTPUT_DIR
"""

import argparse

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shopwatch.llm.alignment import remove_shared_blocks
from shopwatch.llm.documents import has_words
from shopwatch.llm.minhash import find_near_duplicates
from shopwatch.llm.packing import pack_documents
from shopwatch.llm.quality import apply_quality_rules
from shopwatch.llm.queries import END_OF_DOCUMENT, read_documents, tokenizer_path
from shopwatch.llm.substrings import remove_repeated_passages
from shopwatch.session import build_session, new_run_dir

COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove per-host boilerplate lines. Drop documents that are null, empty, short, repetitive or lose too much."""
    flagged_df = apply_quality_rules(docs.select(*COLUMNS))
    return _select_output_columns(
        flagged_df.filter("kept"), F.col("n_removed_lines") > 0
    )


def line_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove blocks of lines that occur in an earlier document. Drop documents that lose all their words."""
    return _drop_emptied_documents(
        remove_shared_blocks(docs.select(*COLUMNS)), F.col("n_removed_lines") > 0
    )


def near_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the earliest document per near-duplicate cluster (80% shingle similarity) and drop duplicate rows."""
    return (
        find_near_duplicates(docs.select(*COLUMNS), min_percent=80, once=True)
        .filter("kept")
        .select(*COLUMNS)
    )


def substring_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove previously seen passages of 20 or more words. Drop documents that lose all their words."""
    return _drop_emptied_documents(
        remove_repeated_passages(docs.select(*COLUMNS)), F.col("n_removed") > 0
    )


def packing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize every row, treating null text as empty, and pack the token ids into 4096-token sequences."""
    return pack_documents(docs, tokenizer_path(), END_OF_DOCUMENT).withColumn(
        "ids_crc32", F.crc32("ids")
    )


STAGES = [
    ("quality_rules", quality_rules),
    ("line_dedup", line_dedup),
    ("minhash_near_dedup", near_dedup),
    ("substring_dedup", substring_dedup),
    ("packing", packing),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages on the documents in ``sf_dir`` and return the packed segments.

    Each stage writes Parquet to a new directory under ``output_dir`` (by default under the shared
    directory), which the next stage reads as its input.
    """
    docs = read_documents(spark, sf_dir)
    run_dir = output_dir or new_run_dir(spark, "corpus")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(
            f"{run_dir}/{name}", compression="zstd"
        )
        docs = spark.read.parquet(f"{run_dir}/{name}")
    return docs


def _drop_emptied_documents(docs: DataFrame, is_shortened: Column) -> DataFrame:
    return _select_output_columns(
        docs.filter(~is_shortened | has_words()), is_shortened
    )


def _select_output_columns(docs: DataFrame, is_shortened: Column) -> DataFrame:
    return docs.withColumn(
        "n_chars", F.when(is_shortened, F.length("text")).otherwise(F.col("n_chars"))
    ).select(*COLUMNS)


if __name__ == "__main__":
    parser = argparse.ArgumentParser(
        description="Turn documents into packed training sequences."
    )
    parser.add_argument("data_dir", help="the folder that holds documents.parquet")
    parser.add_argument(
        "output_dir", help="a new folder, which gets one table per stage"
    )
    arguments = parser.parse_args()
    run(build_session("corpus"), arguments.data_dir, arguments.output_dir)
