"""Quality rules: remove per-host boilerplate lines and flag documents with too little other content."""

from collections.abc import Iterator

import numpy
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopwatch.llm.documents import (
    deduplicate_by_doc,
    text_bytes,
    with_fields,
    join_findings,
)
from shopwatch.llm.lines import text_without_lines
from shopwatch.llm.steps import salted_join, working_tables
from shopwatch.llm.tasks import map_to_struct
from shopwatch.llm.words import coverage_mask, window_hashes
from shopwatch.session import materialize

STATISTICS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")

_SYMBOLS = b"#*$%&|<>"
_REPEAT_WORDS = 8
# Whitespace and UTF-8 continuation bytes.
_NON_WORD_BYTES = b" \t\n\v\f\r" + bytes(range(0x80, 0xC0))


def apply_quality_rules(
    docs: DataFrame,
    host: str = "source",
    max_documents: int = 3,
    max_host_share: float = 0.01,
    min_share_left: float = 0.5,
    min_words: int = 20,
    max_repeat_percent: int = 30,
) -> DataFrame:
    """Remove boilerplate lines from ``text`` and flag documents that pass the quality rules as ``kept``.

    Lines are compared ignoring case, punctuation and whitespace; lines with no letter or digit are never removed.
    A line is boilerplate if it appears in more than ``max_documents`` of its host's documents and in more than
    ``max_host_share`` of them. Identical texts count as one document, so copies and duplicate rows do not
    inflate line frequencies. Null hosts are grouped as a single host, and null ids get no special handling.

    Adds the columns of :func:`with_text_statistics`, computed before boilerplate removal, plus:

    - ``base_failed``: the text has fewer than ``min_words`` words (e.g. null or empty text), or more than
      ``max_repeat_percent`` of its words are in repeated n-grams;
    - ``n_removed_lines``: the number of boilerplate lines removed;
    - ``depleted``: less than ``min_share_left`` of the text's bytes remain after removal;
    - ``kept``: neither ``base_failed`` nor ``depleted`` is true.

    Long texts are not truncated, and values exactly at a threshold pass.
    Empty input yields empty output. Other columns are preserved unless they share a name with an output column.
    """
    join_key = F.struct(
        F.col("doc_id").alias("id"),
        F.xxhash64(host, F.isnull(host), "text").alias("version"),
    )
    boilerplate = _find_boilerplate_lines(
        docs, join_key, host, max_documents, max_host_share
    )
    base_failed = (F.col("n_words") < min_words) | (
        100 * F.col("n_repeat_words") > max_repeat_percent * F.col("n_words")
    )

    def clean_and_flag(df: DataFrame, finding: Column) -> DataFrame:
        excess_boilerplate = F.coalesce(
            finding["share_left"] < min_share_left, F.lit(False)
        )
        return df.withColumns(
            {
                "text": text_without_lines(finding["numbers"]),
                "base_failed": base_failed,
                "n_removed_lines": F.coalesce(
                    F.array_size(finding["numbers"]), F.lit(0)
                ).cast("bigint"),
                "depleted": excess_boilerplate,
                "kept": ~base_failed & ~excess_boilerplate,
            }
        )

    return join_findings(
        with_text_statistics(docs), boilerplate, clean_and_flag, join_key
    )


def with_text_statistics(docs: DataFrame) -> DataFrame:
    """Add statistics computed over each full text, all 0 for null or empty text.

    The columns are ``n_words``, ``word_chars`` (code points in words), ``n_symbols`` (occurrences of
    the characters ``#*$%&|<>``), ``n_dup_lines`` (non-blank lines that duplicate an earlier line), and
    ``n_repeat_words`` (words covered by 8-grams that occur more than once in the text).
    """
    counts = map_to_struct(
        _compute_text_statistics,
        ", ".join(f"{name} BIGINT" for name in STATISTICS),
        text_bytes(),
    )
    return with_fields(
        docs, counts, lambda stats: {name: stats[name] for name in STATISTICS}
    )


def _find_boilerplate_lines(
    docs: DataFrame,
    join_key: Column,
    host: str,
    max_documents: int,
    max_host_share: float,
) -> DataFrame:
    """Return each affected ``doc`` with its boilerplate line ``numbers`` and remaining byte fraction ``share_left``."""
    normalised_line = F.regexp_replace(F.lower("line"), r"[^\p{L}\p{M}\p{N}]+", "")
    with working_tables(docs.sparkSession, "boilerplate") as store:
        hashed_docs = docs.select(
            join_key.alias("doc"),
            F.xxhash64(host, F.isnull(host)).alias("host"),
            F.xxhash64("text").alias("content"),
            F.octet_length("text").alias("text_size"),
            "text",
        )
        lines = store(
            deduplicate_by_doc(hashed_docs)
            .select("*", F.posexplode(F.split("text", "\n")).alias("number", "line"))
            .withColumns(
                {
                    "size": F.octet_length("line"),
                    "line": F.xxhash64("host", normalised_line),
                }
            )
            .drop("text")
        )
        host_doc_counts = (
            lines.filter("number = 0")
            .groupBy("host")
            .agg(F.count_distinct("content").alias("host_documents"))
        )
        repeated_lines = store(
            lines.filter(F.col("line") != F.xxhash64("host", F.lit("")))
            .groupBy("host", "line")
            .agg(
                F.count_distinct("content").alias("documents"),
                F.count("*").alias("count"),
            )
            .filter(F.col("documents") > max_documents)
        )
        boilerplate_lines = store(
            salted_join(
                repeated_lines,
                host_doc_counts,
                "host",
                "line",
                counts=repeated_lines.groupBy("host").count(),
            )
            .filter(F.col("documents") > max_host_share * F.col("host_documents"))
            .select("line", "count")
        )
        boilerplate_by_doc = salted_join(
            lines, boilerplate_lines, "line", "doc"
        ).groupBy("doc")
        remaining_fraction = 1 - F.sum("size") / F.max("text_size")
        return materialize(
            boilerplate_by_doc.agg(
                F.collect_list("number").alias("numbers"),
                remaining_fraction.alias("share_left"),
            )
        )


def _compute_text_statistics(rows: Iterator[tuple]) -> Iterator[tuple]:
    for (text,) in rows:
        words = text.split()
        lines = [line for line in text.split(b"\n") if line.strip()]
        yield (
            len(words),
            len(text.translate(None, _NON_WORD_BYTES)),
            len(text) - len(text.translate(None, _SYMBOLS)),
            len(lines) - len(set(lines)),
            _count_words_in_repeats(words),
        )


def _count_words_in_repeats(words: list[bytes]) -> int:
    hashes = window_hashes(words, _REPEAT_WORDS)
    sorted_hashes = numpy.sort(hashes)
    duplicate_hashes = sorted_hashes[1:][sorted_hashes[1:] == sorted_hashes[:-1]]
    if not len(duplicate_hashes):
        return 0
    starts = numpy.flatnonzero(numpy.isin(hashes, duplicate_hashes))
    return int(coverage_mask(len(words), starts, starts + _REPEAT_WORDS).sum())
