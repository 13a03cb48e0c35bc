from shopwatch.llm.quality import STATISTICS, apply_quality_rules, with_text_statistics
from tests.llm.corpora import collect_by_id, make_documents, line


def test_computes_text_statistics(spark):
    eight_gram = "a b c d e f g h"
    texts = [
        None,
        "é😀 <b> #\n \n \nx\nx\nx ",
        f"{eight_gram} i {eight_gram}",
        "a " * 9,
        "a " * 8,
    ]
    assert collect_by_id(
        with_text_statistics(make_documents(spark, texts)), *STATISTICS
    ) == [
        (0, 0, 0, 0, 0),
        (5, 10, 3, 1, 0),
        (17, 17, 0, 0, 16),
        (9, 9, 0, 0, 9),
        (8, 8, 0, 0, 0),
    ]


def test_line_frequency_counts_distinct_documents_per_host(spark):
    footer, quote = line("footer", 25), line("quote")
    # Each case is (host, input text, expected text, expected kept flag).
    cases = [
        ("big", f"{line(seed, 40)}\n---\n{footer}", f"{line(seed, 40)}\n---", True)
        for seed in range(600)
    ]
    cases += [
        ("big", f"{line(seed, 40)}\n{quote}", f"{line(seed, 40)}\n{quote}", True)
        for seed in range(600, 605)
    ]
    cases += [("big", f" {footer.upper()}!\nalmost nothing", "almost nothing", False)]
    cases += [
        ("small", f"{line('own', 40)}\n{footer}", f"{line('own', 40)}\n{footer}", True)
    ] * 10
    cases += [
        (None, f"{quote}\n{line(seed, 40)}", line(seed, 40), True) for seed in range(4)
    ]
    docs = make_documents(
        spark, [case[1] for case in cases], source=lambda doc_id: cases[doc_id][0]
    )
    assert collect_by_id(apply_quality_rules(docs), "text", "kept") == [
        case[2:] for case in cases
    ]
