"""Near-duplicate detection with MinHash: LSH banding, signature filtering, and exact Jaccard verification.

Two documents are candidates if they share an LSH bucket, i.e. their signatures match on a band. Candidate
pairs are never materialized. Related documents are assigned to the same block, and one task compares the
block's documents together with their bucket leaders and emits only a spanning forest. This resolves
nearly all pairs in linear time. Buckets that still span multiple components are then searched
exhaustively, so every candidate pair is either connected or rejected.
"""

import math
from collections.abc import Iterator

import numpy
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopwatch.llm.components import connected_components
from shopwatch.llm.documents import (
    DOC_TYPE,
    doc_key,
    deduplicate_by_doc,
    text_bytes,
    join_findings,
)
from shopwatch.llm.steps import Store, salted_join, working_tables
from shopwatch.llm.tasks import map_groups, map_rows
from shopwatch.llm.tiles import assign_tiles
from shopwatch.llm.words import window_hashes
from shopwatch.session import materialize

# When sizing blocks, each document takes one slot, plus one per this many shingles.
_SHINGLES_PER_TILE_SLOT = 1000
_SHINGLES_PER_STEP = 256


def find_near_duplicates(
    docs: DataFrame,
    min_percent: int = 80,
    shingle_words: int = 5,
    bands: int = 32,
    band_rows: int = 6,
    seed: int = 0,
    block_size: int = 1000,
    once: bool = False,
) -> DataFrame:
    """Cluster near-duplicate documents, adding ``n_shingles``, ``component_id`` and a ``kept`` flag.

    A document's shingle set holds the 64-bit hashes of its distinct n-grams of ``shingle_words`` words, with
    ASCII letters lowercased; a shorter text is a single shingle. Documents are linked if their Jaccard
    similarity is at least ``min_percent``. Each cluster is a connected component, identified by its
    earliest document, which is kept. With the default bands, the false negative rate is 6 in 100,000
    for a pair at exactly 80% similarity, and about 1 in a million at 85%.

    Rows with no words or a null id are never linked and always kept. Duplicate rows get the same
    result, and with ``once`` only one of them is returned. Long texts are not truncated.
    Empty input yields empty output. Other columns are preserved unless they share a name with an output column.
    """
    minhash = MinHash(min_percent, shingle_words, bands, band_rows, seed)
    texts = deduplicate_by_doc(
        docs.select(doc_key().alias("doc"), text_bytes().alias("text"))
    )
    with working_tables(docs.sparkSession, "minhash") as store:
        sketch_schema = (
            f"doc {DOC_TYPE}, n_shingles BIGINT, set_hash BINARY, signature BINARY"
        )
        sketches = store(map_rows(texts, minhash.sketch, sketch_schema))
        can_link = (F.col("n_shingles") > 0) & F.col("doc.id").isNotNull()
        # Deduplicate identical shingle sets, using the earliest document as the representative.
        distinct_sets = store(
            sketches.filter(can_link)
            .groupBy("set_hash")
            .agg(
                F.min(F.struct("doc", "n_shingles", "signature")).alias("first"),
                F.count("*").alias("count"),
            )
            .select("set_hash", "count", "first.*")
        )
        roots = _find_components(
            distinct_sets, texts, minhash, block_size, store
        ).withColumnRenamed("node", "doc")
        set_roots = distinct_sets.join(roots, "doc", "left").select(
            "set_hash", F.coalesce("root", "doc").alias("root")
        )
        clustered = salted_join(
            sketches.filter(can_link),
            set_roots,
            "set_hash",
            "doc",
            counts=distinct_sets,
        )
        singletons = sketches.filter(~can_link).select(
            "doc", "n_shingles", F.col("doc").alias("root")
        )
        findings = materialize(clustered.select(*singletons.columns).union(singletons))

    def add_result_columns(df: DataFrame, finding: Column) -> DataFrame:
        return df.withColumns(
            {name: finding[name] for name in ("n_shingles", "component_id", "kept")}
        )

    result_columns = F.col("root.id").alias("component_id"), (
        F.col("doc") == F.col("root")
    ).alias("kept")
    return join_findings(
        docs,
        findings.select("doc", "n_shingles", *result_columns),
        add_result_columns,
        once=once,
    )


class MinHash:
    """Executor-side MinHash logic. Signatures keep one byte per minimum (Li and König, "b-Bit Minwise Hashing")."""

    def __init__(
        self,
        min_percent: int,
        shingle_words: int,
        bands: int,
        band_rows: int,
        seed: int,
    ) -> None:
        if not 0 < min_percent <= 100 or min(shingle_words, bands, band_rows) < 1:
            raise ValueError(
                "min_percent must be 1 to 100, and shingle_words, bands and band_rows positive"
            )
        self.min_percent = min_percent
        self.shingle_words = shingle_words
        self.bands = bands
        self.band_rows = band_rows
        n_hashes = bands * band_rows
        threshold = min_percent / 100
        factors, self._terms = numpy.random.default_rng(seed).integers(
            2**32, size=(2, n_hashes), dtype=numpy.uint32
        )
        self._factors = factors | 1
        # Five standard deviations below the expected signature agreement of a pair exactly at the threshold.
        self._min_agreement = n_hashes * threshold - 5 * math.sqrt(
            n_hashes * threshold * (1 - threshold)
        )

    def shingles(self, text: bytes) -> numpy.ndarray:
        """Return the sorted, distinct shingle hashes of a text."""
        words = text.lower().split()
        hashes = numpy.sort(
            window_hashes(words, max(1, min(self.shingle_words, len(words))))
        )
        return numpy.append(hashes[:1], hashes[1:][hashes[1:] != hashes[:-1]])

    def signature(self, shingles: numpy.ndarray) -> bytes:
        """Compute the MinHash signature of a shingle set using multiply-add hash functions."""
        keys = (shingles >> 32).astype(numpy.uint32)
        minima = numpy.full_like(self._factors, 2**32 - 1)
        for start in range(0, len(keys), _SHINGLES_PER_STEP):
            hashed = keys[start : start + _SHINGLES_PER_STEP, None] * self._factors
            hashed += self._terms
            numpy.minimum(minima, hashed.min(axis=0), out=minima)
        return (minima * self._factors >> 24).astype(numpy.uint8).tobytes()

    def sketch(self, rows: Iterator[tuple]) -> Iterator[tuple]:
        """Yield each document's key with the size, digest and signature of its shingle set."""
        for doc, text in rows:
            shingles = self.shingles(text)
            yield doc, len(shingles), xxhash.xxh3_128_digest(
                shingles.tobytes()
            ), self.signature(shingles)

    def confirm(self, tile: Iterator[tuple]) -> Iterator[tuple]:
        """Verify a tile's candidates by exact Jaccard similarity and link each merged component to its new root."""
        _, components, signatures, shingle_sets = zip(*tile)
        signatures = self._matrix(signatures)
        labels = _first_occurrence_indices(components)
        sizes = numpy.array([len(packed) // 8 for packed in shingle_sets])
        unique_shingles, shingle_ids = numpy.unique(
            numpy.frombuffer(b"".join(shingle_sets), numpy.uint64), return_inverse=True
        )
        shingle_sets, shingle_mask, initial_labels = (
            numpy.split(shingle_ids, sizes.cumsum()[:-1]),
            numpy.zeros(len(unique_shingles), bool),
            set(labels),
        )
        for i in range(len(shingle_sets) - 1):
            candidates = self._candidates(signatures, i, labels != labels[i])
            if len(candidates):
                shingle_mask[shingle_sets[i]] = True
                n_shared = numpy.array(
                    [
                        numpy.count_nonzero(shingle_mask[shingle_sets[j]])
                        for j in candidates
                    ]
                )
                shingle_mask[shingle_sets[i]] = False
                matches = candidates[
                    100 * n_shared
                    >= self.min_percent * (sizes[i] + sizes[candidates] - n_shared)
                ]
                labels_to_merge = labels[[i, *matches]]
                labels[numpy.isin(labels, labels_to_merge)] = labels_to_merge.min()
        return (
            (components[label], components[labels[label]])
            for label in initial_labels
            if labels[label] != label
        )

    def request(self, tile: Iterator[tuple]) -> Iterator[tuple]:
        """Search a bucket tile by signature only and yield the block pairs in which each document needs verification."""
        keys, slices, docs, blocks, components, signatures = zip(*tile)
        signatures = self._matrix(signatures)
        labels = _first_occurrence_indices(components)
        slices = numpy.array(slices)
        block_ids, blocks = numpy.unique(blocks, return_inverse=True)
        is_diagonal = keys[0]["low"] == keys[0]["high"]
        needs_comparison = numpy.zeros((len(docs), len(block_ids)), bool)
        for i in range(len(docs) - 1 if len(block_ids) > 1 else 0):
            unresolved = (
                (labels != labels[i])
                & (blocks != blocks[i])
                & (is_diagonal | (slices != slices[i]))
            )
            candidates = self._candidates(signatures, i, unresolved)
            needs_comparison[i, blocks[candidates]] = needs_comparison[
                candidates, blocks[i]
            ] = True
        for i, block in zip(*needs_comparison.nonzero()):
            yield sorted([block_ids[blocks[i]], block_ids[block]]), docs[i], components[
                i
            ]

    def _matrix(self, signatures: tuple[bytes, ...]) -> numpy.ndarray:
        return numpy.frombuffer(b"".join(signatures), numpy.uint8).reshape(
            len(signatures), -1
        )

    def _candidates(
        self, signatures: numpy.ndarray, index: int, eligible: numpy.ndarray
    ) -> numpy.ndarray:
        """Return the ``eligible`` rows after ``index`` that share a band and enough signature positions with it."""
        indices = index + 1 + numpy.flatnonzero(eligible[index + 1 :])
        agreement = signatures[indices] == signatures[index]
        is_similar = agreement.sum(axis=1, dtype=numpy.uint16) >= self._min_agreement
        return indices[is_similar][
            agreement[is_similar]
            .reshape(-1, self.bands, self.band_rows)
            .all(axis=2)
            .any(axis=1)
        ]


def _first_occurrence_indices(components: tuple[dict, ...]) -> numpy.ndarray:
    first_index = {}
    return numpy.array(
        [
            first_index.setdefault(tuple(key.values()), index)
            for index, key in enumerate(components)
        ]
    )


def _find_components(
    distinct_sets: DataFrame,
    texts: DataFrame,
    minhash: MinHash,
    block_size: int,
    store: Store,
) -> DataFrame:
    """Compute the connected components of the similarity graph over distinct shingle sets."""
    members = _bucket_members(distinct_sets, minhash, store)
    block_assignments = _assign_blocks(members, distinct_sets, block_size, store)

    def compute_shingles(rows: Iterator[tuple]) -> Iterator[tuple]:
        return (
            (doc, signature, minhash.shingles(text).tobytes())
            for doc, text, signature in rows
        )

    candidate_texts = texts.join(block_assignments.select("doc", "signature"), "doc")
    shingle_sets = store(
        map_rows(
            candidate_texts,
            compute_shingles,
            f"doc {DOC_TYPE}, signature BINARY, shingles BINARY",
        )
    )

    def find_edges(tile_assignments: DataFrame) -> DataFrame:
        with_shingles = salted_join(
            tile_assignments,
            shingle_sets,
            "doc",
            "tile",
            counts=tile_assignments.groupBy("doc").count(),
        )
        tiles = with_shingles.select("tile", "component", "signature", "shingles")
        return map_groups(
            tiles,
            "tile",
            ["component"],
            minhash.confirm,
            f"node {DOC_TYPE}, peer {DOC_TYPE}",
        )

    doc_and_leaders = F.explode(F.array_append("leaders", F.col("doc"))).alias("doc")
    tile_assignments = store(
        block_assignments.select(F.col("block").alias("tile"), doc_and_leaders)
        .distinct()
        .withColumn("component", F.col("doc"))
    )
    roots = connected_components(find_edges(tile_assignments), store)

    labelled = block_assignments.join(
        roots.withColumnRenamed("node", "doc"), "doc", "left"
    ).select(
        "doc",
        "block",
        F.coalesce("root", "doc").alias("component"),
        "signature",
        "buckets",
    )
    # Two-member buckets are already resolved, since one of the two is the leader.
    labelled_members = (
        store(labelled).withColumn("bucket", F.explode("buckets")).drop("buckets")
    )
    tiles = assign_tiles(
        labelled_members, "bucket", "component", store, block_size, min_members=3
    )
    request_schema = f"tile ARRAY<BIGINT>, doc {DOC_TYPE}, component {DOC_TYPE}"
    tile_assignments = store(
        map_groups(tiles, "tile", ["slice"], minhash.request, request_schema).distinct()
    )
    if (
        tile_assignments.isEmpty()
        or (new_edges := store(find_edges(tile_assignments))).isEmpty()
    ):
        return roots
    return connected_components(new_edges.union(roots), store)


def _bucket_members(
    distinct_sets: DataFrame, minhash: MinHash, store: Store
) -> DataFrame:
    """Return one row per ``doc`` and shared LSH ``bucket``, with the bucket's earliest document as ``leader``."""
    band = F.substring(
        "signature", F.col("band") * minhash.band_rows + 1, F.lit(minhash.band_rows)
    )
    banded = distinct_sets.withColumn(
        "band", F.explode(F.sequence(F.lit(0), F.lit(minhash.bands - 1)))
    ).select("doc", F.xxhash64("band", band).alias("bucket"))
    buckets = banded.groupBy("bucket").agg(
        F.min("doc").alias("leader"), F.count("*").alias("count")
    )
    return salted_join(banded, store(buckets.filter("count > 1")), "bucket", "doc")


def _assign_blocks(
    members: DataFrame, distinct_sets: DataFrame, block_size: int, store: Store
) -> DataFrame:
    """Assign each document a ``block`` by its earliest bucket leader, hash-partitioning oversized groups."""
    buckets_by_doc = members.groupBy("doc").agg(
        F.collect_set("leader").alias("leaders"),
        F.collect_list("bucket").alias("buckets"),
    )
    candidate_docs = store(
        buckets_by_doc.join(
            distinct_sets.select("doc", "n_shingles", "signature"), "doc"
        ).withColumn("family", F.array_min("leaders"))
    )
    n_blocks = F.ceil(
        F.sum(F.col("n_shingles") + _SHINGLES_PER_TILE_SLOT)
        / (block_size * _SHINGLES_PER_TILE_SLOT)
    )
    group_sizes = store(
        candidate_docs.groupBy("family").agg(
            n_blocks.alias("blocks"), F.count("*").alias("count")
        )
    )
    block_id = F.xxhash64("family", F.pmod(F.xxhash64("doc"), F.col("blocks"))).alias(
        "block"
    )
    return store(
        salted_join(candidate_docs, group_sizes, "family", "doc").select(
            "doc", block_id, "leaders", "buckets", "signature"
        )
    )
