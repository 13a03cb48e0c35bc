"""Packing of tokenized documents into training sequences using first-fit decreasing.

Documents are hash-partitioned into groups of bounded size, and each group is packed independently: chunks
are placed longest first into the first sequence they fit. A tournament tree over the remaining capacities
finds that sequence in logarithmic time (Johnson, "Fast algorithms for bin packing", 1974).
"""

import math
from collections import Counter
from collections.abc import Iterator

import numpy
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopwatch.llm.bpe import encode_rows, broadcast_vocabulary
from shopwatch.llm.documents import text_bytes
from shopwatch.llm.tasks import map_groups, map_rows

_PIECE_SCHEMA = (
    "doc_id BIGINT, start BIGINT, length BIGINT, doc_tokens BIGINT, ids BINARY"
)


def pack_documents(
    docs: DataFrame,
    tokenizer_path: str,
    eos_token_id: int,
    capacity: int = 4096,
    seed: int = 0,
    group_documents: int = 10_000,
    group_bytes: int = 16 * 2**20,
) -> DataFrame:
    """Return one row per document chunk, with its ``sequence_id`` and its ``offset`` in that sequence.

    Each document is tokenized and terminated with ``eos_token_id``. It is split only if it exceeds
    ``capacity``, into full-length chunks and a remainder. Each chunk has a ``doc_id``, its ``start`` offset
    within the document's ``doc_tokens`` tokens, its ``length``, and its token ``ids`` as little-endian
    uint32 values; other input columns are dropped. Sequence ids are unique but not consecutive.

    On average, a group holds at most ``group_documents`` documents and ``group_bytes`` of text. Null or empty
    text becomes the single token ``eos_token_id``. Duplicate rows and rows with a null id are packed normally;
    each task salts the duplicates it reads, spreading them across all groups to avoid skew. Chunks of equal
    length are ordered by a seeded hash, so the result is reproducible. Empty input yields empty output.
    """
    if min(capacity, group_documents, group_bytes) < 1:
        raise ValueError("capacity, group_documents and group_bytes must be positive")
    texts = docs.select(F.col("doc_id").cast("bigint"), text_bytes().alias("text"))
    n_docs, total_bytes = texts.agg(F.count("*"), F.sum(F.octet_length("text"))).first()
    n_groups = max(
        1,
        math.ceil(n_docs / group_documents),
        math.ceil((total_bytes or 0) / group_bytes),
    )
    vocabulary = broadcast_vocabulary(docs.sparkSession, tokenizer_path)

    def tokenize_and_chunk(rows: Iterator[tuple]) -> Iterator[tuple]:
        seen_counts = Counter()
        partition_id = TaskContext.get().partitionId()
        for (doc_id, text), tokens in encode_rows(vocabulary.value, rows):
            occurrence = seen_counts[row_key := (doc_id, hash(text))]
            seen_counts[row_key] += 1
            salt = (partition_id << 32) + occurrence if occurrence else None
            token_ids = numpy.append(tokens, eos_token_id).astype("<u4")
            for start in range(0, len(token_ids), capacity):
                chunk = token_ids[start : start + capacity]
                yield doc_id, start, len(chunk), len(token_ids), chunk.tobytes(), salt

    def pack_first_fit(chunks: Iterator[tuple]) -> Iterator[tuple]:
        sequences = TournamentTree(capacity)
        for group_id, doc_id, start, length, doc_tokens, token_ids, *_ in chunks:
            sequence_index, offset = sequences.place(length)
            yield doc_id, start, length, doc_tokens, token_ids, sequence_index * n_groups + group_id, offset

    chunk_hash = F.xxhash64(F.lit(seed), "doc_id", "start", "ids", "repeat")
    chunks = map_rows(
        texts, tokenize_and_chunk, f"{_PIECE_SCHEMA}, repeat BIGINT"
    ).select(
        F.pmod(chunk_hash, F.lit(n_groups)).alias("group"),
        "*",
        (capacity - F.col("length")).alias("room"),
        chunk_hash.alias("draw"),
    )
    return map_groups(
        chunks,
        "group",
        ["room", "draw"],
        pack_first_fit,
        f"{_PIECE_SCHEMA}, sequence_id BIGINT, offset BIGINT",
    )


class TournamentTree:
    """Tracks remaining capacity per bin. Each internal node holds the maximum of its subtree; node 1 is the root."""

    def __init__(self, capacity: int) -> None:
        self._capacity = capacity
        self._bins = 1
        self._room = [0, capacity]

    def place(self, length: int) -> tuple[int, int]:
        """Place an item in the first bin it fits and return (bin index, offset). ``length`` must not exceed capacity."""
        if self._room[1] < length:
            self._double()
        remaining, node = self._room, 1
        while node < self._bins:
            node = 2 * node + (remaining[2 * node] < length)
        placement = node - self._bins, self._capacity - remaining[node]
        remaining[node] -= length
        while node := node // 2:
            remaining[node] = max(remaining[2 * node], remaining[2 * node + 1])
        return placement

    def _double(self) -> None:
        leaves = self._room[self._bins :] + [self._capacity] * self._bins
        self._bins *= 2
        self._room = [0] * self._bins + leaves
        for node in range(self._bins - 1, 0, -1):
            self._room[node] = max(self._room[2 * node], self._room[2 * node + 1])
