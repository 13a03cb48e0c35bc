"""Language identification using prediction by partial matching (PPM).

Each language is modelled as a tree of byte contexts with next-byte counts. A text is assigned
to the language whose tree would compress it best. Code lengths follow Moffat's method C with
exclusion ("Implementing the PPM data compression scheme", 1990). Counts are not updated during scoring.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy
import pyarrow
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shopwatch.llm.documents import text_bytes, with_fields
from shopwatch.llm.tasks import map_to_struct, iter_chunks, map_rows

UNDETERMINED = "und"
MAX_LANGUAGES = 2000

# An n-gram is a context and its next byte, packed into one integer. Symbol 256 is start-of-text padding.
_SYMBOL_BITS, _BEFORE_TEXT, _MAX_ORDER = 9, 256, 6
_SEGMENT_BYTES = 2**18

# One level per context length, longest first. Each level is a set of parallel arrays.
ContextTree = list[dict[str, numpy.ndarray]]


@dataclass(frozen=True)
class LanguageModel:
    """Per-language context trees. ``order`` is the maximum context length in bytes."""

    order: int
    trees: dict[str, ContextTree]


def fit_languages(
    train_df: DataFrame, order: int = 3, sample_bytes: int = 8 * 2**20
) -> LanguageModel:
    """Train a model on the rows with a non-null ``lang`` and a non-empty ``text``.

    The ``sample_bytes`` budget is split evenly across languages. Whole, deduplicated texts are sampled in
    hash order until each language's quota is reached. This bounds the model size to at most one entry
    per level per sampled byte. Raises ``ValueError`` if there are more than ``MAX_LANGUAGES`` labels.
    """
    if not 0 <= order <= _MAX_ORDER or sample_bytes < 1:
        raise ValueError(f"order must be 0 to {_MAX_ORDER}, and sample_bytes positive")

    def count_ngrams(rows):
        for lang, text in rows:
            for segment in extract_ngrams(text, order):
                yield lang, *numpy.unique(segment, return_counts=True)

    counts = (
        map_rows(
            _sample_training_texts(train_df, sample_bytes),
            count_ngrams,
            "lang STRING, gram ARRAY<BIGINT>, n ARRAY<BIGINT>",
        )
        .select("lang", F.inline(F.arrays_zip("gram", "n")))
        .groupBy("lang", "gram")
        .agg(F.sum("n").alias("n"))
        .toArrow()
        .group_by("lang")
        .aggregate([("gram", "list"), ("n", "list")])
    )
    trees = {
        lang.as_py(): build_tree(
            ngrams.values.to_numpy(), ngram_counts.values.to_numpy(), order
        )
        for lang, ngrams, ngram_counts in zip(
            counts["lang"], counts["gram_list"], counts["n_list"]
        )
    }
    return LanguageModel(order, dict(sorted(trees.items())))


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Predict each row's language from its full text only, adding ``lang_pred``, ``score`` and ``bits_per_byte``.

    The score is the posterior probability under a uniform prior. Ties are broken by language name.
    The result is ``und`` with score 0 and a null code length if the text is null or has no letters,
    or if the model is empty. Long texts are processed in segments, which does not affect the result.
    Each row is scored independently, so duplicate rows and null ids need no special handling.
    Empty input yields empty output. Input columns are preserved unless an output column has the same name.
    """
    trees = docs.sparkSession.sparkContext.broadcast(model.trees)
    order = model.order

    def predict(rows):
        for chunk in iter_chunks(rows):
            yield from _predict_languages(
                [text or b"" for (text,) in chunk], trees.value, order
            )

    text_with_letters = F.when(F.col("text").rlike(r"\p{L}"), text_bytes())
    prediction = map_to_struct(
        predict,
        "lang_pred STRING, score DOUBLE, bits_per_byte DOUBLE",
        text_with_letters,
    )
    return with_fields(
        docs,
        prediction,
        lambda result: {
            name: result[name] for name in ("lang_pred", "score", "bits_per_byte")
        },
    )


def extract_ngrams(text: bytes, order: int) -> Iterator[numpy.ndarray]:
    """Yield one packed n-gram per byte of ``text``, in segments of bounded length."""
    data = numpy.frombuffer(text, numpy.uint8)
    symbols = numpy.full(order, _BEFORE_TEXT, numpy.int64)
    for start in range(0, len(data), _SEGMENT_BYTES):
        segment = data[start : start + _SEGMENT_BYTES]
        symbols = numpy.concatenate([symbols[len(symbols) - order :], segment])
        ngrams = symbols[: len(segment)].copy()
        for shift in range(1, order + 1):
            ngrams <<= _SYMBOL_BITS
            ngrams |= symbols[shift : shift + len(segment)]
        yield ngrams


def build_tree(
    max_order_ngrams: numpy.ndarray, frequencies: numpy.ndarray, order: int
) -> ContextTree:
    """Build a context tree from the highest-order n-grams and their frequencies."""
    levels = []
    for context_length in range(order + 1):
        mask = (1 << _SYMBOL_BITS * (context_length + 1)) - 1
        ngrams, ngram_indices = numpy.unique(
            max_order_ngrams & mask, return_inverse=True
        )
        counts = numpy.bincount(ngram_indices, frequencies)
        contexts, context_indices, num_successors = numpy.unique(
            ngrams >> _SYMBOL_BITS, return_inverse=True, return_counts=True
        )
        # Parent-context counts of the bytes seen after each context. These are excluded after an escape.
        parent_counts = counts
        if levels:
            parent_counts = levels[-1]["counts"][
                levels[-1]["grams"].searchsorted(ngrams & levels[-1]["mask"])
            ]
        levels.append(
            {
                "mask": numpy.int64(mask),
                "grams": ngrams,
                "counts": counts,
                "contexts": contexts,
                "followers": num_successors,
                "totals": numpy.bincount(context_indices, counts),
                "in_parent": numpy.bincount(context_indices, parent_counts),
            }
        )
    return levels[::-1]


def code_lengths(tree: ContextTree, ngrams: numpy.ndarray) -> numpy.ndarray:
    """Return the code length in bits of each n-gram's last byte given its context, including escapes."""
    bits = numpy.zeros(len(ngrams))
    uncoded = numpy.ones(len(ngrams), bool)
    excluded_count = excluded_bytes = 0
    for level in tree:
        context_indices, has_context = _search_sorted(
            level["contexts"], (ngrams & level["mask"]) >> _SYMBOL_BITS
        )
        ngram_indices, has_ngram = _search_sorted(
            level["grams"], ngrams & level["mask"]
        )
        escapes = level["followers"][context_indices] - excluded_bytes
        total = level["totals"][context_indices] - excluded_count + escapes
        # Escaping costs zero bits if the context is unseen or all its successors are already excluded.
        active = uncoded & has_context & (escapes > 0)
        bits[active] += numpy.log2(
            total[active]
            / numpy.where(has_ngram, level["counts"][ngram_indices], escapes)[active]
        )
        uncoded &= ~has_ngram
        excluded_count = has_context * level["in_parent"][context_indices]
        excluded_bytes = has_context * level["followers"][context_indices]
    bits[uncoded] += numpy.log2(256 - excluded_bytes[uncoded])
    return bits


def _search_sorted(
    sorted_keys: numpy.ndarray, values: numpy.ndarray
) -> tuple[numpy.ndarray, numpy.ndarray]:
    indices = sorted_keys.searchsorted(values).clip(max=len(sorted_keys) - 1)
    return indices, sorted_keys[indices] == values


def _predict_languages(
    texts: list[bytes], trees: dict[str, ContextTree], order: int
) -> Iterator[tuple]:
    languages = list(trees)
    bits = numpy.zeros((len(trees), len(texts)))
    for chunk in iter_chunks(
        (index, part)
        for index, text in enumerate(texts)
        for part in extract_ngrams(text, order)
    ):
        text_indices, segments = zip(*chunk)
        offsets = numpy.cumsum([0, *map(len, segments[:-1])])
        # Texts share most of their n-grams, so score each distinct n-gram only once per tree.
        encoded = pyarrow.array(numpy.concatenate(segments)).dictionary_encode()
        ngrams = encoded.dictionary.to_numpy()
        ngram_indices = encoded.indices.to_numpy().astype(numpy.intp)
        for totals, tree in zip(bits, trees.values()):
            numpy.add.at(
                totals,
                list(text_indices),
                numpy.add.reduceat(
                    code_lengths(tree, ngrams).take(ngram_indices), offsets
                ),
            )
    for text, lengths in zip(texts, bits.T):
        if text and languages:
            best = lengths.argmin()
            yield languages[best], 1 / numpy.exp2(
                lengths[best] - lengths
            ).sum(), lengths[best] / len(text)
        else:
            yield UNDETERMINED, 0.0, None


def _sample_training_texts(train_df: DataFrame, sample_bytes: int) -> DataFrame:
    size = F.octet_length("text")
    sample_key = F.xxhash64("text") / 2.0**64 + 0.5
    texts = train_df.filter(F.col("lang").isNotNull() & (size > 0)).select(
        "lang", text_bytes().alias("text")
    )
    lang_stats = (
        texts.groupBy("lang")
        .agg(F.sum(size), F.min(sample_key))
        .take(MAX_LANGUAGES + 1)
    )
    if len(lang_stats) > MAX_LANGUAGES:
        raise ValueError(f"lang has more than {MAX_LANGUAGES} different values")
    if not lang_stats:
        return texts
    quota = sample_bytes / len(lang_stats)
    # Pre-sample about twice each language's quota, and at least one text, before applying the exact cutoff.
    sampling_rates = F.create_map(
        *[
            F.lit(item)
            for lang, total, min_key in lang_stats
            for item in (lang, max(2 * quota / total, min_key))
        ]
    )
    preceding_bytes = (
        F.sum(size).over(Window.partitionBy("lang").orderBy(sample_key)) - size
    )
    sampled = texts.filter(sample_key <= sampling_rates[F.col("lang")]).distinct()
    return (
        sampled.withColumn("before", preceding_bytes)
        .filter(F.col("before") < quota)
        .drop("before")
    )
