import math
from collections import Counter, defaultdict

import numpy
import pytest

from shopwatch.llm.language import (
    build_tree,
    code_lengths,
    fit_languages,
    extract_ngrams,
    identify_languages,
)
from shopwatch.llm.queries import language_id, read_documents
from tests.llm.corpora import collect_by_id, make_documents, line


def reference_code_length(training_text, text, order):
    """Compute the code length of ``text`` in bits, byte by byte, using PPM method C with exclusion."""
    context_counts = defaultdict(Counter)
    padded = [None] * order + list(training_text)
    for pos in range(order, len(padded)):
        for length in range(order + 1):
            context_counts[tuple(padded[pos - length : pos])][padded[pos]] += 1
    bits, padded = 0, [None] * order + list(text)
    for pos in range(order, len(padded)):
        byte, excluded = padded[pos], set()
        for length in range(order, -1, -1):
            counts = {
                symbol: n
                for symbol, n in context_counts[
                    tuple(padded[pos - length : pos])
                ].items()
                if symbol not in excluded
            }
            if counts:
                bits -= math.log2(
                    counts.get(byte, len(counts)) / (sum(counts.values()) + len(counts))
                )
            if byte in counts:
                break
            excluded |= counts.keys()
        else:
            bits += math.log2(256 - len(excluded))
    return bits


def build_context_tree(training_text, order):
    return build_tree(
        *numpy.unique(next(extract_ngrams(training_text, order)), return_counts=True),
        order,
    )


@pytest.mark.parametrize("order", [0, 1, 3, 6])
def test_code_lengths_match_reference(order):
    training_text = line(1, 300).encode()
    text = (line(2, 30) + " ünseen " + line(1, 30)).encode()
    bits = code_lengths(
        build_context_tree(training_text, order), next(extract_ngrams(text, order))
    ).sum()
    assert bits == pytest.approx(reference_code_length(training_text, text, order))


@pytest.mark.parametrize("context", [b"", b"abr", b"cad", b"zzz", b"zra"])
def test_next_byte_probabilities_sum_to_one(context):
    ngrams = numpy.array(
        [next(extract_ngrams(context + bytes([byte]), 3))[-1] for byte in range(256)]
    )
    assert numpy.exp2(
        -code_lengths(build_context_tree(b"abracadabra abracas", 3), ngrams)
    ).sum() == pytest.approx(1)


def test_contexts_span_segment_boundaries():
    segments = list(extract_ngrams(b"abcdefg" * 100_000, 3))
    assert len(segments) > 1
    assert len(numpy.unique(numpy.concatenate(segments)[3:])) == 7


def test_predicts_language_of_held_out_documents(spark, sample_dir):
    held_out = language_id(spark, sample_dir).filter("held_out")
    predictions = held_out.join(read_documents(spark, sample_dir), "doc_id").collect()
    assert len(predictions) > 30
    assert sum(row.lang_pred == row.lang for row in predictions) >= 0.97 * len(
        predictions
    )
    assert all(0.25 <= row.score <= 1 for row in predictions)


def test_training_sample_is_bounded_and_includes_rare_languages(spark):
    rows = [("big", line(seed, 20)) for seed in range(500)] + [
        ("rare", "zzz"),
        (None, "qqq"),
        ("mute", None),
    ]
    model = fit_languages(
        spark.createDataFrame(rows, "lang STRING, text STRING"), sample_bytes=4000
    )
    bytes_per_lang = {
        lang: tree[0]["counts"].sum() for lang, tree in model.trees.items()
    }
    assert bytes_per_lang.keys() == {"big", "rare"}
    assert bytes_per_lang["rare"] == 3 and 2000 <= bytes_per_lang["big"] < 2200


def test_tie_resolves_to_first_language_and_text_without_letters_is_undetermined(spark):
    model = fit_languages(
        spark.createDataFrame(
            [("b", "same"), ("a", "same")], "lang STRING, text STRING"
        )
    )
    result_df = identify_languages(
        make_documents(spark, ["some", "東京", "12 ?"]), model
    )
    assert collect_by_id(result_df, "lang_pred", "score") == [
        ("a", 0.5),
        ("a", 0.5),
        ("und", 0.0),
    ]
