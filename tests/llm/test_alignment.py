import random
from itertools import combinations, pairwise

from hypothesis import given, settings
from hypothesis import strategies as st

from shopwatch.llm.alignment import (
    PatienceDiff,
    build_alignment_groups,
    remove_shared_blocks,
)
from tests.llm.corpora import collect_by_id, make_documents, line


def longest_common_subsequence(left, right):
    lengths = [0] * (len(right) + 1)
    for left_item in left:
        prev_lengths = list(lengths)
        for j, right_item in enumerate(right):
            lengths[j + 1] = (
                prev_lengths[j] + 1
                if left_item == right_item
                else max(lengths[j], prev_lengths[j + 1])
            )
    return lengths[-1]


@settings(deadline=None, database=None)
@given(st.lists(st.integers(0, 9)), st.lists(st.integers(0, 9)))
def test_matches_are_equal_items_in_order(left, right):
    matches = PatienceDiff(left).matches(right)
    assert all(left[i] == right[j] for i, j in matches)
    assert all(
        prev[0] < curr[0] and prev[1] < curr[1] for prev, curr in pairwise(matches)
    )


@settings(deadline=None, database=None)
@given(
    st.lists(st.integers(0, 20), unique=True), st.lists(st.integers(0, 20), unique=True)
)
def test_alignment_is_optimal_for_unique_items(left, right):
    assert len(PatienceDiff(left).matches(right)) == longest_common_subsequence(
        left, right
    )


def test_matches_repeated_items_adjacent_to_unique_items():
    blocks = PatienceDiff("x}A}}yB}z").blocks("}A}}B}")
    assert list(blocks) == [(range(1, 5), range(0, 4)), (range(6, 8), range(4, 6))]


def test_removes_shared_blocks_from_later_document(spark):
    a, b, c, d, new_line = (line(seed) for seed in range(5))
    short_lines = [f"item {i}" for i in range(12)]
    # Each case is (input lines, expected remaining lines).
    cases = [
        ([a, b, "The end.", c], [a, b, "The end.", c]),
        ([d, *short_lines], [d, *short_lines]),
        ([new_line, f"  {a}\r", "", b, "own"], [new_line, "own"]),
        (["one", "The end.", "two"], ["one", "The end.", "two"]),
        ([c, "between", d], ["between"]),
        (["list:", *short_lines], ["list:"]),
        ([line(9), line(9)], [line(9), line(9)]),
    ]
    actual = collect_by_id(
        remove_shared_blocks(
            make_documents(spark, ["\n".join(lines) for lines, _ in cases])
        ),
        "text",
        "removed_blocks",
    )
    assert [text.split("\n") for text, _ in actual] == [
        expected for _, expected in cases
    ]
    assert actual[4][1] == [
        {"start": 0, "end": 1, "source_id": 0},
        {"start": 2, "end": 3, "source_id": 1},
    ]


def test_keeps_only_first_occurrence_of_frequent_passage_and_footer(spark):
    passage = "\n".join(line(seed) for seed in range(4))
    passage_texts = [f"{passage}\n{line(100 + seed)}" for seed in range(600)]
    footer_texts = [f"{line(1000 + seed, 40)}\n{line('footer')}" for seed in range(300)]
    actual = collect_by_id(
        remove_shared_blocks(make_documents(spark, passage_texts + footer_texts)),
        "text",
    )
    assert actual[:600] == [
        passage_texts[0],
        *(line(100 + seed) for seed in range(1, 600)),
    ]
    assert actual[600:] == [
        footer_texts[0],
        *(line(1000 + seed, 40) for seed in range(1, 300)),
    ]


def test_block_removal_is_independent_of_document_frequency(spark):
    texts, expected = [], []
    for num_docs in (50, 5000):
        for block in (
            line(f"footer {num_docs}"),
            "\n".join(f"item {i} of {num_docs}" for i in range(6)),
        ):
            unique_bodies = [line(len(texts) + i, 40) for i in range(num_docs)]
            texts += [f"{body}\n{block}" for body in unique_bodies]
            expected += [texts[-num_docs], *unique_bodies[1:]]
    assert (
        collect_by_id(remove_shared_blocks(make_documents(spark, texts)), "text")
        == expected
    )


def test_detects_block_whose_lines_first_occur_in_separate_documents(spark):
    items = [f"item number {i}" for i in range(6)]
    single_item_texts = [f"{line(i)}\n{item}" for i, item in enumerate(items)]
    first, second = ("\n".join([line(seed), *items]) for seed in ("first", "second"))
    actual = collect_by_id(
        remove_shared_blocks(
            make_documents(spark, [*single_item_texts, first, second])
        ),
        "text",
        "removed_blocks",
    )
    assert [text for text, _ in actual] == [*single_item_texts, first, line("second")]
    assert actual[-1][1] == [{"start": 1, "end": 7, "source_id": 6}]


def test_removes_overlap_between_book_and_quotes_from_later_document(spark):
    book = [line(seed) for seed in range(3000)]
    quotes = [
        [line(f"remark {start}"), *book[start : start + 30]]
        for start in range(1000, 1800)
    ]
    texts = ["\n".join(lines) for lines in (book[10:20], book, *quotes)]
    actual = collect_by_id(remove_shared_blocks(make_documents(spark, texts)), "text")
    assert actual == [
        texts[0],
        "\n".join(book[:10] + book[20:]),
        *(quote[0] for quote in quotes),
    ]


def test_long_outline_is_replicated_only_to_distribute_its_pairs(spark):
    book_length = 20_000
    quote_length = 100
    num_quotes = 1000
    lengths = spark.range(num_quotes + 1).selectExpr(
        "struct(id) AS doc", f"if(id = 0, {book_length}, {quote_length}) AS length"
    )
    outlines = lengths.selectExpr(
        "doc",
        *(f"sequence(1, length) AS {name}" for name in ("hash", "size", "number")),
    )
    pairs = lengths.filter("doc.id > 0").selectExpr(
        "struct(doc, length) AS later",
        f"struct(struct(0L AS id) AS doc, {book_length} AS length) AS earlier",
    )
    group_stats = build_alignment_groups(pairs, outlines, lambda df: df).selectExpr(
        "count(DISTINCT meeting)", "sum(size(hash))"
    )
    assert group_stats.first() == (
        quote_length * num_quotes / book_length,
        2 * quote_length * num_quotes,
    )


def test_matches_brute_force_when_line_order_is_preserved(spark):
    rng = random.Random(0)
    line_pool = [
        f"line {i} ".ljust(rng.choice([10, 15, 25, 40, 70]), "x") for i in range(150)
    ]
    starts = [rng.randrange(len(line_pool)) for _ in range(250)]
    texts = [
        [
            line_text
            for line_text in line_pool[start : start + rng.randrange(25)]
            if rng.random() < 0.7
        ]
        for start in starts
    ]
    expected, seen = [], set()
    for lines in texts:
        spans = [
            span
            for span in combinations(range(len(lines) + 1), 2)
            if len("".join(lines[slice(*span)])) >= 50
        ]
        blocks = {tuple(lines[start:end]): range(start, end) for start, end in spans}
        removed_indices = {i for block in blocks.keys() & seen for i in blocks[block]}
        expected.append(
            "\n".join(
                line_text
                for i, line_text in enumerate(lines)
                if i not in removed_indices
            )
        )
        seen |= blocks.keys()
    assert (
        collect_by_id(
            remove_shared_blocks(make_documents(spark, list(map("\n".join, texts)))),
            "text",
        )
        == expected
    )


def test_removes_block_repeated_or_reordered_in_source_document(spark):
    a = line("a")
    b = line("b")
    repeated_line = line("twice")
    source_texts = [f"x\n{repeated_line}\ny\n{repeated_line}\nz", f"{a}\n{b}"]
    texts = [
        *source_texts,
        *(f"p{i}\n{repeated_line}\nq{i}" for i in range(3)),
        *[f"{b}\n{a}"] * 3,
    ]
    actual = collect_by_id(remove_shared_blocks(make_documents(spark, texts)), "text")
    assert actual == [*source_texts, "p0\nq0", "p1\nq1", "p2\nq2", "", "", ""]


def test_reports_moved_block_as_single_span(spark):
    moved_lines = [line(0), "", line(1), "short", line(2)]
    unmoved_lines = [line(seed) for seed in range(10, 20)]
    texts = [
        "\n".join(moved_lines + unmoved_lines),
        "\n".join(unmoved_lines + moved_lines),
    ]
    actual = collect_by_id(
        remove_shared_blocks(make_documents(spark, texts)), "removed_blocks"
    )
    assert actual == [
        [],
        [
            {"start": 0, "end": 10, "source_id": 0},
            {"start": 10, "end": 15, "source_id": 0},
        ],
    ]


def test_matches_brute_force_with_repeated_reordered_and_blank_lines(spark):
    rng = random.Random(0)
    line_pool = [
        f"line {i} ".ljust(size, "x")
        for i, size in enumerate([10, 15, 25, 40, 49, 50, 70] * 2)
    ]
    texts = [
        rng.choices([*line_pool, "", "", f"own {i}"], k=rng.randrange(1, 25))
        for i in range(600)
    ]
    actual = collect_by_id(
        remove_shared_blocks(make_documents(spark, map("\n".join, texts))),
        "text",
        "removed_blocks",
    )
    seen = {}
    for doc_id, (lines, (text, removed_blocks)) in enumerate(
        zip(texts, actual, strict=True)
    ):
        blocks = {
            range(start, end): tuple(filter(None, lines[start:end]))
            for start, end in combinations(range(len(lines) + 1), 2)
            if lines[start] and lines[end - 1] and len("".join(lines[start:end])) >= 50
        }
        removed_indices = {
            i for span, block in blocks.items() if block in seen for i in span
        }
        assert text == "\n".join(
            line_text for i, line_text in enumerate(lines) if i not in removed_indices
        )
        assert all(
            block["source_id"] in seen[blocks[range(block["start"], block["end"])]]
            for block in removed_blocks
        )
        for block in blocks.values():
            seen.setdefault(block, set()).add(doc_id)
