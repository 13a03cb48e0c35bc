"""Exact substring deduplication using seed-and-extend matching.

Winnowing (Schleimer et al., 2003) selects the word n-gram with the smallest hash in each window as its
anchor, so identical windows have identical anchors. Every later occurrence of an anchor is a seed. A seed
is joined only with the first occurrence, never with all the others, and the match is extended word by
word in both directions to a maximal repeat.

Two later occurrences may share a longer match with each other than with the first. To avoid missing these,
the windows around a seed that its repeat does not cover are compared with each other by digest.
"""

import re
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import numpy
import xxhash
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopwatch.llm.documents import (
    DOC_TYPE,
    get_comparable_documents,
    text_bytes,
    with_fields,
    join_findings,
)
from shopwatch.llm.steps import Store, salted_join, working_tables
from shopwatch.llm.tasks import map_to_struct, map_rows
from shopwatch.llm.words import coverage_mask, find_true_runs, window_hashes
from shopwatch.session import materialize

# The source text of a match is fetched in pages of this many words, plus the overlap that their windows need.
_PAGE_WORDS = 64
_SPANS_TYPE = "ARRAY<STRUCT<start: INT, end: INT>>"
_WORD_PATTERN = re.compile(rb"(\S+)")


def remove_repeated_passages(
    docs: DataFrame, min_words: int = 20, anchor_words: int = 8
) -> DataFrame:
    """Remove from ``text`` every sequence of ``min_words`` words that also starts earlier in the corpus.

    "Earlier" means in a document with a smaller id, or at a smaller offset in the same document. Words are
    split on ASCII whitespace and compared exactly. Matching runs against the original input, so the first
    occurrence is the canonical one. The remaining text keeps its spacing; a removed span is replaced by a
    newline if it contained one, and by a space otherwise.

    Adds ``n_words`` (before removal), ``n_removed`` and ``removed_spans`` (zero-based, end-exclusive word
    offsets). Texts without repeats, null or empty texts, and rows with a null id are unchanged. Duplicate
    rows are treated as one document and get the same result. Texts are never truncated.
    Empty input gives empty output. Other columns are preserved unless their names match an output column.
    """
    if not 1 <= anchor_words <= min_words:
        raise ValueError("anchor_words must be between 1 and min_words")

    def build_columns(result: Column) -> dict[str, Column]:
        stats = {
            name: result[name] for name in ("n_words", "n_removed", "removed_spans")
        }
        return {
            "text": F.coalesce(result["text"].cast("string"), F.col("text")),
            **stats,
        }

    def remove_spans(df: DataFrame, spans: Column) -> DataFrame:
        schema = f"text BINARY, n_words BIGINT, n_removed BIGINT, removed_spans {_SPANS_TYPE}"
        return with_fields(
            df,
            map_to_struct(_cut, schema, text_bytes(), spans["starts"], spans["ends"]),
            build_columns,
        )

    return join_findings(
        docs,
        _repeats(get_comparable_documents(docs), _Matcher(min_words, anchor_words)),
        remove_spans,
    )


@dataclass(frozen=True)
class _Matcher:
    """Executor-side matching steps that process one document at a time."""

    min_words: int
    anchor_words: int

    @property
    def reach(self) -> int:
        """Maximum distance in words from the start of a window to its anchor."""
        return self.min_words - self.anchor_words

    def winnow(self, rows: Iterator[tuple]) -> Iterator[tuple]:
        for doc, text in rows:
            hashes = window_hashes(text.split(), self.anchor_words).view(numpy.int64)
            if len(hashes) > self.reach:
                windows = sliding_window_view(hashes, self.reach + 1)
                is_anchor = numpy.zeros(len(hashes), bool)
                for batch_start in range(0, len(windows), 2**16):
                    min_offsets = windows[batch_start : batch_start + 2**16].argmin(
                        axis=1
                    )
                    is_anchor[
                        batch_start + numpy.arange(len(min_offsets)) + min_offsets
                    ] = True
                yield doc, hashes[is_anchor], numpy.flatnonzero(is_anchor).astype(
                    numpy.int32
                )

    def pages(self, rows: Iterator[tuple]) -> Iterator[tuple]:
        for doc, text, page_numbers in rows:
            words = text.split()
            for page_number in page_numbers:
                end = (page_number + 1) * _PAGE_WORDS + self.min_words
                yield (doc, page_number), b" ".join(
                    words[self._page_start(page_number) : end]
                )

    def extend(self, rows: Iterator[tuple]) -> Iterator[tuple]:
        for doc, text, pages in rows:
            words, sources, seeds = text.split(), defaultdict(dict), []
            for page in pages:
                source = sources[tuple(page["source"].values())]
                source.update(
                    enumerate(page["words"].split(), self._page_start(page["number"]))
                )
                seeds += [
                    (start, shift, source)
                    for start, shift in zip(page["starts"], page["shifts"])
                ]
            repeats, uncovered = self._grow(words, seeds)
            digests = [
                xxhash.xxh3_128_digest(b" ".join(words[start : start + self.min_words]))
                for start in uncovered
            ]
            yield doc, repeats, uncovered, digests

    def _grow(
        self, words: list[bytes], seeds: list[tuple]
    ) -> tuple[list[tuple[int, int]], list[int]]:
        """Extend seeds to maximal repeats. Return the repeats and the start offsets of uncovered seed windows."""
        n_windows = len(words) - self.min_words + 1
        repeats = []
        seeded = numpy.zeros(n_windows, bool)
        repeated = bytearray(n_windows)
        for seed_start, shift, source in seeds:
            first_window = max(0, seed_start - self.reach)
            if repeated.find(0, first_window, seed_start + 1) < 0:
                continue
            seeded[first_window : seed_start + 1] = True
            start = end = seed_start
            while start > 0 and words[start - 1] == source.get(start - 1 + shift):
                start -= 1
            while end < len(words) and words[end] == source.get(end + shift):
                end += 1
            if (n_covered := end - start - self.min_words + 1) > 0:
                repeats.append((start, end))
                repeated[start : start + n_covered] = b"\1" * n_covered
        return (
            repeats,
            numpy.flatnonzero(seeded & ~numpy.frombuffer(repeated, bool)).tolist(),
        )

    def _page_start(self, page_number: int) -> int:
        return max(0, page_number * _PAGE_WORDS - self.reach)


def _repeats(texts: DataFrame, matcher: _Matcher) -> DataFrame:
    """Return the ``starts`` and ``ends`` of the repeated spans for each ``doc`` that has any. Spans may overlap."""
    with working_tables(texts.sparkSession, "repeats") as store:
        anchors = store(
            map_rows(
                texts,
                matcher.winnow,
                f"doc {DOC_TYPE}, anchor ARRAY<BIGINT>, start ARRAY<INT>",
            )
        )
        seeds = _later_occurrences(anchors, "anchor", store)
        schema = f"doc {DOC_TYPE}, repeats {_SPANS_TYPE}, start ARRAY<INT>, digest ARRAY<BINARY>"
        with_pages = texts.join(_source_pages(seeds, texts, matcher, store), "doc")
        extended = store(map_rows(with_pages, matcher.extend, schema))
        extra = _later_occurrences(extended, "digest", store).select(
            "doc", "start", F.col("start") + matcher.min_words
        )
        spans = extended.select("doc", F.inline("repeats")).union(extra).groupBy("doc")
        return materialize(
            spans.agg(
                F.collect_list("start").alias("starts"),
                F.collect_list("end").alias("ends"),
            )
        )


def _later_occurrences(per_doc: DataFrame, key: str, store: Store) -> DataFrame:
    """Explode the ``key`` and ``start`` arrays and return every occurrence after each key's ``first`` position."""
    occurrences = per_doc.select("doc", F.inline(F.arrays_zip(key, "start")))
    position = F.struct("doc", "start")
    key_stats = occurrences.groupBy(key).agg(
        F.min(position).alias("first"), F.count("*").alias("count")
    )
    return salted_join(
        occurrences, store(key_stats.filter("count > 1")), key, "doc"
    ).filter(position != F.col("first"))


def _source_pages(
    seeds: DataFrame, texts: DataFrame, matcher: _Matcher, store: Store
) -> DataFrame:
    """For each ``doc``, collect the ``pages`` of earlier text that its seeds refer to, each with its seeds."""
    page = F.struct(
        F.col("first.doc").alias("source"),
        F.expr(f"int(first.start DIV {_PAGE_WORDS})").alias("number"),
    )
    seed = F.struct("start", (F.col("first.start") - F.col("start")).alias("shift"))
    requests = store(
        seeds.groupBy("doc", page.alias("page")).agg(
            F.collect_list(seed).alias("seeds")
        )
    )
    counts = store(requests.groupBy("page").count())
    to_fetch = counts.groupBy(F.col("page.source").alias("doc")).agg(
        F.collect_list("page.number").alias("numbers")
    )
    schema = f"page STRUCT<source: {DOC_TYPE}, number: INT>, words BINARY"
    fetched = salted_join(
        requests,
        map_rows(texts.join(to_fetch, "doc"), matcher.pages, schema),
        "page",
        "doc",
        counts,
    )
    starts = F.col("seeds.start").alias("starts")
    shifts = F.col("seeds.shift").alias("shifts")
    pages = F.collect_list(
        F.struct("page.source", "page.number", "words", starts, shifts)
    )
    return fetched.groupBy("doc").agg(pages.alias("pages"))


def _cut(rows: Iterator[tuple]) -> Iterator[tuple]:
    for text, starts, ends in rows:
        if starts is None:
            yield None, len(text.split()), 0, []
            continue
        # Word i is parts[2 * i + 1]; the even indices hold the surrounding whitespace.
        parts = _WORD_PATTERN.split(text)
        removed = coverage_mask(len(parts) // 2, numpy.array(starts), numpy.array(ends))
        spans = list(map(tuple, find_true_runs(removed).tolist()))
        output_parts = []
        cursor = 0
        for start, end in spans:
            output_parts += parts[cursor : 2 * start]
            if start > 0 and end < len(removed):
                output_parts.append(
                    b"\n"
                    if b"\n" in b"".join(parts[2 * start : 2 * end + 1 : 2])
                    else b" "
                )
            cursor = 2 * end + 1
        yield b"".join(output_parts + parts[cursor:]), len(removed), int(
            removed.sum()
        ), spans
