"""Line deduplication by aligning each document with the earlier documents it overlaps.

A document's seeds are its minimal blocks, which together cover every longer block. Each document is paired
with the documents in which its seeds first occur. A duplicate cluster of any size therefore produces
one candidate pair per copy, and the first occurrence of a line is never removed.

A patience diff misses repeated or reordered blocks. These are reconstructed from the shared seeds it
leaves uncovered, so every block that occurs in an earlier document is removed.

Alignment uses only line indexes, i.e. the hashes of a document's lines. In each pair, the shorter index
is shuffled to the longer one, so a book quoted by a million pages is not replicated a million times.
"""

from array import array
from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from collections.abc import Hashable, Iterator, Sequence
from functools import partial
from itertools import accumulate, groupby, pairwise
from operator import itemgetter
from typing import NamedTuple

import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopwatch.llm.documents import DOC_TYPE, get_comparable_documents, join_findings
from shopwatch.llm.lines import text_without_lines
from shopwatch.llm.steps import Store, salted_join, working_tables
from shopwatch.llm.tasks import map_to_struct, map_groups
from shopwatch.session import materialize

_BLOCK_TYPE = "STRUCT<start: INT, end: INT, source_id: BIGINT>"
_SEED_TYPE = "STRUCT<hash: BIGINT, place: INT, start: INT, end: INT>"
# Approximate number of lines aligned against one line index per task, raised to the index's own length if larger.
_LINES_PER_ALIGNMENT_GROUP = 10_000


def remove_shared_blocks(docs: DataFrame, min_block_bytes: int = 50) -> DataFrame:
    """Remove blocks of lines from ``text`` that also occur in an earlier document.

    Lines are compared after trimming whitespace, and blank lines neither count towards nor break a block.
    A block must be at least ``min_block_bytes`` long. It is removed regardless of how many documents contain
    it, or where and how often it occurs in each.

    Adds ``n_lines`` (before removal), ``n_removed_lines`` and ``removed_blocks`` (zero-based, end-exclusive
    line ranges, each with its ``source_id``). Null text has no lines and empty text has one; both are left
    unchanged, as are rows without an id. Duplicate rows count as one document and get the same result.
    Lines repeated only within a document are kept. Long texts are never truncated, and empty input
    produces empty output. Other columns pass through unless they share a name with an output column.
    """
    with working_tables(docs.sparkSession, "alignment") as store:
        line_indexes_df = store(_build_line_indexes(docs, min_block_bytes))
        seeds_df = store(_find_shared_seeds(line_indexes_df, store))
        pairs_df = store(seeds_df.select("later", "earlier").distinct())
        align = partial(_align, min_block_bytes)
        schema = f"doc {DOC_TYPE}, block {_BLOCK_TYPE}"
        aligned_df = map_groups(
            build_alignment_groups(pairs_df, line_indexes_df, store),
            "meeting",
            ["is_shorter"],
            align,
            schema,
        )
        blocks_df = _collect_blocks(aligned_df, seeds_df)
        line_numbers = F.flatten(
            F.transform(
                "blocks", lambda block: F.sequence(block["start"], block["end"] - 1)
            )
        )
        deletions_df = materialize(
            blocks_df.withColumn("numbers", F.array_distinct(line_numbers))
        )

    def apply_deletions(rows: DataFrame, deletions: Column) -> DataFrame:
        return rows.withColumns(
            {
                "text": text_without_lines(deletions["numbers"]),
                "n_lines": F.coalesce(
                    F.array_size(F.split("text", "\n")), F.lit(0)
                ).cast("bigint"),
                "n_removed_lines": F.coalesce(
                    F.array_size(deletions["numbers"]), F.lit(0)
                ).cast("bigint"),
                "removed_blocks": F.coalesce(
                    deletions["blocks"], F.array().cast(f"ARRAY<{_BLOCK_TYPE}>")
                ),
            }
        )

    return join_findings(docs, deletions_df, apply_deletions)


class PatienceDiff:
    """Aligns a reference sequence with others. Runtime depends on their lengths and barely on the reference's."""

    def __init__(self, items: Sequence[Hashable]) -> None:
        self._items = items
        self._places = defaultdict(list)
        for pos, item in enumerate(items):
            self._places[item].append(pos)

    def matches(self, other: Sequence[Hashable]) -> list[tuple[int, int]]:
        """Return the pairs of aligned positions in this sequence and ``other``, increasing in both.

        Match the common prefix and suffix of a region, then anchor on the longest common subsequence of the
        items that are unique on both sides. Repeat for the regions between the anchors.
        """
        items = self._items
        matches = []
        regions = [(0, len(self._items), 0, len(other))]
        while regions:
            start, end, other_start, other_end = regions.pop()
            while (
                start < end
                and other_start < other_end
                and items[start] == other[other_start]
            ):
                matches.append((start, other_start))
                start, other_start = start + 1, other_start + 1
            while (
                start < end
                and other_start < other_end
                and items[end - 1] == other[other_end - 1]
            ):
                end, other_end = end - 1, other_end - 1
                matches.append((end, other_end))
            counts = Counter(other[other_start:other_end])
            unique_matches = []
            for other_pos in range(other_start, other_end):
                positions = self._places.get(other[other_pos], ())
                first = bisect_left(positions, start)
                if (
                    counts[other[other_pos]] == 1
                    and bisect_left(positions, end) == first + 1
                ):
                    unique_matches.append((positions[first], other_pos))
            if anchors := _longest_increasing_subsequence(unique_matches):
                matches += anchors
                boundaries = pairwise(
                    [(start - 1, other_start - 1), *anchors, (end, other_end)]
                )
                regions += [
                    (before[0] + 1, after[0], before[1] + 1, after[1])
                    for before, after in boundaries
                ]
        return sorted(matches)

    def blocks(self, other: Sequence[Hashable]) -> Iterator[tuple[range, range]]:
        """Yield the ranges in this sequence and ``other`` for each run of matches that is contiguous in both."""
        offsets = (
            (pos - index, other_pos - index, index)
            for index, (pos, other_pos) in enumerate(self.matches(other))
        )
        for (offset, other_offset), run in groupby(
            offsets, key=lambda entry: entry[:2]
        ):
            indexes = [index for *_, index in run]
            start, end = indexes[0], indexes[-1] + 1
            yield range(offset + start, offset + end), range(
                other_offset + start, other_offset + end
            )


def _longest_increasing_subsequence(
    pairs: list[tuple[int, int]],
) -> list[tuple[int, int]]:
    """Return the longest increasing subsequence of ``pairs`` using patience sorting."""
    pile_tops, predecessor = [], {}
    for pair in pairs:
        pile = bisect_left(pile_tops, pair)
        predecessor[pair] = pile_tops[pile - 1] if pile else None
        pile_tops[pile : pile + 1] = [pair]
    subsequence = pile_tops[-1:]
    while subsequence and predecessor[subsequence[-1]]:
        subsequence.append(predecessor[subsequence[-1]])
    return subsequence[::-1]


def _build_line_indexes(docs: DataFrame, min_block_bytes: int) -> DataFrame:
    """Return each ``doc`` with its ``seeds`` and ``hash``, ``size`` and ``number`` arrays for its non-blank lines."""

    def build_line_struct(line: Column, number: Column) -> Column:
        return F.struct(
            F.xxhash64(line).alias("hash"),
            F.octet_length(line).alias("size"),
            number.alias("number"),
        )

    trimmed = F.transform(
        F.split(F.col("text").cast("string"), "\n"),
        lambda line: F.btrim(line, F.lit(" \t\v\f\r")),
    )
    lines = F.filter(
        F.transform(trimmed, build_line_struct), lambda line: line["size"] > 0
    )
    # Wrap the lines in a generator so they are evaluated once, not once per column that references them.
    doc_lines_df = get_comparable_documents(docs).select(
        "doc", F.explode(F.array(lines)).alias("lines")
    )
    columns = F.col("hash"), F.col("size"), F.col("number")
    seeds = map_to_struct(
        partial(_generate_seeds, min_block_bytes),
        f"seeds ARRAY<{_SEED_TYPE}>",
        *columns,
    )["seeds"]
    return doc_lines_df.select(
        "doc", "lines.hash", "lines.size", "lines.number"
    ).withColumn("seeds", seeds)


def _generate_seeds(min_block_bytes: int, rows: Iterator[tuple]) -> Iterator[tuple]:
    """Yield each document's seeds: the minimal blocks starting or ending at each line, and adjacent long-line pairs.

    Every line of a block, even a blank one, is covered by a seed within that block. ``place`` is the seed's
    position among the non-blank lines.
    """
    min_bytes = max(min_block_bytes, 1)
    for hashes, sizes, line_numbers in rows:
        hashes, offsets, spans = (
            array("q", hashes),
            list(accumulate(sizes, initial=0)),
            set(),
        )
        for pos, size in enumerate(sizes):
            if min_bytes <= offsets[-1] - offsets[pos]:
                spans.add((pos, bisect_left(offsets, offsets[pos] + min_bytes)))
            if size < min_bytes <= offsets[pos + 1]:
                spans.add(
                    (bisect_right(offsets, offsets[pos + 1] - min_bytes) - 1, pos + 1)
                )
            if pos and min_bytes <= min(size, sizes[pos - 1]):
                spans.add((pos - 1, pos + 1))
        seeds = [
            (
                xxhash.xxh3_64_intdigest(hashes[start:end]) - 2**63,
                start,
                line_numbers[start],
                line_numbers[end - 1] + 1,
            )
            for start, end in sorted(spans)
        ]
        yield (seeds,)


def _find_shared_seeds(line_indexes_df: DataFrame, store: Store) -> DataFrame:
    """Return the ``start`` and ``end`` of each seed in a ``later`` document that first occurs in an ``earlier`` one.

    Both documents are structs of ``doc`` and ``length`` in lines. ``shift`` is the seed's position in the later
    document minus its position in the earlier one.
    """
    seeds_df = line_indexes_df.select(
        F.struct("doc", F.size("hash").alias("length")).alias("later"),
        F.inline("seeds"),
    )
    first_occurrence = F.min(F.struct(F.col("later").alias("earlier"), "place")).alias(
        "first"
    )
    shared_df = store(
        seeds_df.groupBy("hash")
        .agg(first_occurrence, F.count("*").alias("count"))
        .filter("count > 1")
    )
    return (
        salted_join(seeds_df, shared_df, "hash", "later")
        .select(
            "later",
            "first.earlier",
            "start",
            "end",
            (F.col("place") - F.col("first.place")).alias("shift"),
        )
        .filter(F.col("later") != F.col("earlier"))
    )


def build_alignment_groups(
    pairs_df: DataFrame, line_indexes_df: DataFrame, store: Store
) -> DataFrame:
    """Partition the pairs' line indexes into groups keyed by ``meeting``: one longer index plus shorter ones.

    A longer index is replicated to an extra group only for at least as many lines from other documents as it has
    itself. This bounds the shuffle to one copy of each index plus twice the shorter index of each pair.
    """
    by_length = F.sort_array(
        F.array(
            *[
                F.struct(f"{side}.length", f"{side}.doc")
                for side in ("earlier", "later")
            ]
        )
    )
    ordered_pairs_df = pairs_df.select(
        by_length[0].alias("shorter"), by_length[1].alias("longer")
    )
    num_groups = F.ceil(
        F.sum("shorter.length")
        / F.greatest(F.max("longer.length"), F.lit(_LINES_PER_ALIGNMENT_GROUP))
    )
    group_counts_df = store(
        ordered_pairs_df.groupBy("longer").agg(
            num_groups.alias("parts"), F.count("*").alias("count")
        )
    )

    def assign_groups(rows: DataFrame, side: str, salt: Column) -> DataFrame:
        group_key = F.struct("longer.doc", "part")
        is_shorter = F.lit(side == "shorter")
        return rows.withColumn("part", salt).select(
            group_key.alias("meeting"), is_shorter.alias("is_shorter"), f"{side}.doc"
        )

    longer_df = assign_groups(
        group_counts_df, "longer", F.explode(F.sequence(F.lit(0), F.col("parts") - 1))
    )
    shorter_df = salted_join(ordered_pairs_df, group_counts_df, "longer", "shorter")
    assignments_df = store(
        longer_df.union(
            assign_groups(
                shorter_df, "shorter", F.pmod(F.xxhash64("shorter"), F.col("parts"))
            )
        )
    )
    joined_df = salted_join(
        assignments_df,
        line_indexes_df,
        "doc",
        "meeting",
        counts=assignments_df.groupBy("doc").count(),
    )
    return joined_df.select("meeting", "is_shorter", "doc", "hash", "size", "number")


class _LineIndex(NamedTuple):
    doc: tuple[int, int]
    hashes: list[int]
    sizes: list[int]
    numbers: list[int]


def _align(min_block_bytes: int, meeting: Iterator[tuple]) -> Iterator[tuple]:
    """Align a group's first line index with the rest, yielding the later document and its line range per block."""
    line_indexes = (
        _LineIndex((doc["id"], doc["version"]), *line_arrays)
        for _, _, doc, *line_arrays in meeting
    )
    longer = next(line_indexes)
    diff = PatienceDiff(longer.hashes)
    for shorter in line_indexes:
        earlier, later = sorted(
            [longer, shorter], key=lambda line_index: line_index.doc
        )
        for longer_range, shorter_range in diff.blocks(shorter.hashes):
            if (
                sum(longer.sizes[longer_range.start : longer_range.stop])
                >= min_block_bytes
            ):
                block = longer_range if later is longer else shorter_range
                yield later.doc, (
                    later.numbers[block[0]],
                    later.numbers[block[-1]] + 1,
                    earlier.doc[0],
                )


def _collect_blocks(aligned_df: DataFrame, seeds_df: DataFrame) -> DataFrame:
    """Collect the sorted ``blocks`` per ``doc``: aligned blocks plus those built from uncovered shared seeds."""
    seed = F.struct(
        "earlier.doc.id", "earlier.doc.version", "shift", "start", "end"
    ).alias("seed")
    matches_df = aligned_df.unionByName(
        seeds_df.select("later.doc", seed), allowMissingColumns=True
    )
    grouped_df = matches_df.groupBy("doc").agg(
        F.collect_list("block").alias("aligned"), F.collect_list("seed").alias("seeds")
    )
    merged = map_to_struct(
        _add_uncovered_seeds,
        f"blocks ARRAY<{_BLOCK_TYPE}>",
        F.col("aligned"),
        F.col("seeds"),
    )
    return grouped_df.select("doc", merged["blocks"].alias("blocks"))


def _add_uncovered_seeds(rows: Iterator[tuple]) -> Iterator[tuple]:
    """Add seeds not fully covered by aligned blocks, merging those that overlap or are adjacent in both documents."""
    for aligned_blocks, seeds in rows:
        blocks, prev_source_key = [
            (block["start"], block["end"], block["source_id"])
            for block in aligned_blocks
        ], None
        covered_lines = {
            number for start, end, _ in blocks for number in range(start, end)
        }
        uncovered_seeds = (
            seed
            for seed in seeds
            if not covered_lines.issuperset(range(seed["start"], seed["end"]))
        )
        for *source_key, start, end in sorted(
            map(itemgetter("id", "version", "shift", "start", "end"), uncovered_seeds)
        ):
            if source_key == prev_source_key and start <= blocks[-1][1]:
                start, prev_end, _ = blocks.pop()
                end = max(end, prev_end)
            blocks.append((start, end, source_key[0]))
            prev_source_key = source_key
        yield (sorted(blocks),)
