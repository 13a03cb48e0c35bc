import random
from collections import defaultdict

import numpy
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from shopwatch.llm.packing import TournamentTree, pack_documents
from shopwatch.llm.queries import tokenizer_path
from tests.llm.corpora import EDGE_CASE_TEXTS, make_documents, line


def assert_packed(chunks, texts, capacity):
    """Assert that the chunks reassemble into the reference token ids of ``texts``. Return the sequence fill ratio."""
    tokenizer = Tokenizer.from_file(tokenizer_path().removeprefix("file://"))
    ids = defaultdict(list)
    sequence_lengths = defaultdict(int)
    for chunk in sorted(chunks, key=lambda chunk: chunk.start):
        assert chunk.start == len(ids[chunk.doc_id]) and 4 * chunk.length == len(
            chunk.ids
        )
        ids[chunk.doc_id] += numpy.frombuffer(chunk.ids, "<u4").tolist()
    assert ids == {
        doc_id: tokenizer.encode(text or "", add_special_tokens=False).ids + [2]
        for doc_id, text in texts
    }
    for chunk in sorted(chunks, key=lambda chunk: chunk.offset):
        assert chunk.offset == sequence_lengths[
            chunk.sequence_id
        ] and chunk.doc_tokens == len(ids[chunk.doc_id])
        sequence_lengths[chunk.sequence_id] += chunk.length
    assert max(sequence_lengths.values()) <= capacity
    return sum(sequence_lengths.values()) / (capacity * len(sequence_lengths))


@settings(deadline=None, database=None)
@given(st.lists(st.integers(1, 20), max_size=100))
def test_tournament_tree_matches_first_fit(lengths):
    tree = TournamentTree(20)
    bin_loads = [0] * len(lengths)
    for length in lengths:
        expected_bin = next(
            index for index, used in enumerate(bin_loads) if used + length <= 20
        )
        assert tree.place(length) == (expected_bin, bin_loads[expected_bin])
        bin_loads[expected_bin] += length


def test_packs_each_token_once_with_low_padding_regardless_of_partitioning(spark):
    rng = random.Random(1)
    texts = [line(seed, rng.randrange(120)) for seed in range(600)] + EDGE_CASE_TEXTS

    def pack(docs):
        return sorted(
            pack_documents(
                docs, tokenizer_path(), 2, capacity=256, group_documents=250
            ).collect()
        )

    chunks = pack(make_documents(spark, texts))
    assert assert_packed(chunks, enumerate(texts), 256) > 0.96
    assert {chunk.sequence_id % 3 for chunk in chunks} == {0, 1, 2}
    assert chunks == pack(make_documents(spark, texts).repartition(2))


def test_duplicate_rows_are_distributed_evenly_across_groups(spark):
    docs = spark.range(6000, numPartitions=3).selectExpr(
        "bigint(NULL) AS doc_id", "'same' AS text"
    )
    chunks = pack_documents(docs, tokenizer_path(), 2, group_documents=600).collect()
    assert (
        len({(chunk.sequence_id, chunk.offset) for chunk in chunks})
        == len(chunks)
        == 6000
    )
    groups = [chunk.sequence_id % 10 for chunk in chunks]
    assert all(500 < groups.count(group) < 700 for group in range(10))
