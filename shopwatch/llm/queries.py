"""Queries that run each operator with its production settings on the corpus in a data directory.

The results are meant for auditing: they report counts and digests in place of the operators' text and token output.
"""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shopwatch.llm.alignment import remove_shared_blocks
from shopwatch.llm.bpe import encode_documents
from shopwatch.llm.documents import WHITE_SPACE, text_bytes
from shopwatch.llm.embeddings import find_similar_vectors
from shopwatch.llm.language import fit_languages, identify_languages
from shopwatch.llm.license_rules import BASE_RULES, RULES
from shopwatch.llm.licenses import distinct_labels, scan_licenses
from shopwatch.llm.minhash import find_near_duplicates
from shopwatch.llm.packing import pack_documents
from shopwatch.llm.quality import STATISTICS, apply_quality_rules
from shopwatch.llm.sharding import shuffle_into_shards, write_shards
from shopwatch.llm.substrings import remove_repeated_passages
from shopwatch.session import new_run_dir
from shopwatch.sources.feeds import feed_path

TOKENIZER_FILE = "word_bpe_49k.json"
END_OF_DOCUMENT = 2


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the corpus, with columns ``doc_id``, ``text``, ``lang``, ``source`` and ``n_chars``."""
    return spark.read.parquet(feed_path(data_dir, "documents"))


def tokenizer_path(directory: str | None = None) -> str:
    """Return the production tokenizer's path in ``directory``, which defaults to the local ``$TOKENIZER_DIR``."""
    return f"{directory or 'file://' + os.path.abspath(os.environ['TOKENIZER_DIR'])}/{TOKENIZER_FILE}"


def language_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language. A 25% ``held_out`` split is excluded from training to measure accuracy."""
    docs = read_documents(spark, data_dir).withColumn(
        "held_out", F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    )
    model = fit_languages(docs.filter(~F.col("held_out")))
    return identify_languages(docs, model).select(
        "doc_id", "held_out", "lang_pred", "score", "bits_per_byte"
    )


def embedding_near_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each embedding's degree and connected component, linking same-label pairs at cosine similarity >= 0.93."""
    vectors = spark.read.parquet(feed_path(data_dir, "embeddings"))
    return find_similar_vectors(vectors, min_cosine=0.93).select(
        "vec_id", "n_links", "component_id", "kept"
    )


def substring_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove repeated 20-word passages and return each document's word counts and a digest of the remaining words."""
    normalized_text = F.trim(
        F.regexp_replace(F.coalesce("text", F.lit("")), WHITE_SPACE, " ")
    )
    deduplicated = remove_repeated_passages(
        read_documents(spark, data_dir), min_words=20
    )
    return deduplicated.select(
        "doc_id", "n_words", "n_removed", _sha256(normalized_text).alias("kept_sha256")
    )


def shuffled_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the corpus as 16 shuffled shards with equal row counts and return an index of the written rows."""
    sharded = shuffle_into_shards(read_documents(spark, data_dir), shards=16)
    return write_shards(sharded, new_run_dir(spark, "shards")).select(
        "doc_id",
        (F.octet_length(text_bytes()).cast("bigint") + 1).alias("size"),
        F.crc32(text_bytes()).alias("text_crc32"),
        F.lit("rows").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def line_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove blocks of lines shared with earlier documents and return the remaining text and the blocks' source."""
    return remove_shared_blocks(read_documents(spark, data_dir)).select(
        "doc_id",
        "n_lines",
        "n_removed_lines",
        F.size("removed_blocks").cast("bigint").alias("n_blocks"),
        F.array_min("removed_blocks.source_id").alias("first_source_id"),
        "text",
    )


def license_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's license labels and where the four base rules match, including suppressed matches."""
    base_rules = [RULES.index(rule) for rule in BASE_RULES]
    base_matches = F.filter(
        "detections", lambda detection: detection["rule"].isin(base_rules)
    )
    return scan_licenses(read_documents(spark, data_dir)).select(
        "doc_id",
        "n_words",
        F.size(base_matches).cast("bigint").alias("n_base"),
        F.array_min(base_matches["start"]).cast("bigint").alias("first_word"),
        F.array_max(base_matches["start"]).cast("bigint").alias("last_word"),
        F.array_join(distinct_labels(base_matches), ",").alias("base_labels"),
        F.array_join(
            F.array_sort(F.array_union(distinct_labels(base_matches), "licenses")), ","
        ).alias("labels"),
        "score",
    )


def bpe_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's token count and digests of its token ids and decoded text."""
    return encode_documents(
        read_documents(spark, data_dir), tokenizer_path(tokenizer_dir), decode=True
    ).select(
        "doc_id",
        F.size("ids").cast("bigint").alias("n_tokens"),
        _sha256(F.array_join(F.col("ids").cast("array<string>"), " ")).alias(
            "ids_sha256"
        ),
        _sha256(F.col("decoded")).alias("decoded_sha256"),
    )


def minhash_near_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate documents, linking pairs whose five-word shingles have Jaccard similarity >= 85%."""
    clustered = find_near_duplicates(read_documents(spark, data_dir), min_percent=85)
    return clustered.select("doc_id", "n_shingles", "component_id", "kept")


def sequence_packing(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack documents into 4096-token training sequences and return the position of each document chunk."""
    chunks = pack_documents(
        read_documents(spark, data_dir), tokenizer_path(tokenizer_dir), END_OF_DOCUMENT
    )
    return chunks.select(
        "doc_id",
        "start",
        "length",
        F.crc32("ids").alias("ids_crc32"),
        "doc_tokens",
        "sequence_id",
        "offset",
    )


def quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text statistics, its number of removed boilerplate lines, and whether it is kept."""
    evaluated = apply_quality_rules(read_documents(spark, data_dir))
    return evaluated.select(
        "doc_id", *STATISTICS, "base_failed", "kept", "n_removed_lines"
    )


def _sha256(text: Column) -> Column:
    return F.sha2(text.cast("binary"), 256)
