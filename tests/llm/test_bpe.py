import json
import os
import random
from functools import cache, partial
from pathlib import Path

import numpy
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from shopwatch.llm.bpe import (
    Encoder,
    decode_documents,
    decode_ids,
    encode_documents,
    read_vocabulary,
)
from tests.llm.corpora import EDGE_CASE_TEXTS, collect_by_id, make_documents

TOKENIZER_FILES = ["word_bpe_49k.json", "byte_bpe_50k.json"]


def tokenizer_path(name):
    return Path(os.environ["TOKENIZER_DIR"]) / name


@cache
def coders(name):
    spec = tokenizer_path(name).read_text()
    vocabulary = read_vocabulary(spec)
    return (
        Encoder(vocabulary),
        partial(decode_ids, vocabulary),
        Tokenizer.from_str(spec),
    )


def assert_matches_reference_tokenizer(name, text):
    encoder, decode, reference = coders(name)
    (ids,) = encoder.encode([text.encode()])
    assert ids.tolist() == reference.encode(text, add_special_tokens=False).ids
    assert decode(ids) == reference.decode(ids.tolist(), skip_special_tokens=False)


@pytest.mark.parametrize("name", TOKENIZER_FILES)
@settings(deadline=None, database=None, max_examples=300)
@given(
    st.text() | st.text("aeinrst'S .!0") | st.text(st.characters(max_codepoint=0x17F))
)
def test_arbitrary_text_matches_reference(name, text):
    assert_matches_reference_tokenizer(name, text)


@pytest.mark.parametrize("name", TOKENIZER_FILES)
def test_long_words_repeated_characters_and_concatenated_tokens_match_reference(name):
    rng, reference = random.Random(1), coders(name)[2]
    tokens = sorted(token.removesuffix("</w>") for token in reference.get_vocab())
    assert_matches_reference_tokenizer(
        name,
        " ".join(
            "".join(rng.choices(tokens, k=rng.randint(1, 3))) for _ in range(10_000)
        ),
    )
    assert_matches_reference_tokenizer(
        name,
        " ".join(
            unit * count
            for unit in ("a", "ha", ".", "!", "-", "😂")
            for count in range(70)
        ),
    )
    assert_matches_reference_tokenizer(name, "".join(rng.choices("etaoinsh", k=50_000)))
    assert_matches_reference_tokenizer(
        name, " ".join(f"a{chr(codepoint)}b" for codepoint in range(0x300))
    )


@pytest.mark.parametrize("name", TOKENIZER_FILES)
def test_decoding_random_ids_matches_reference(name):
    _, decode, reference = coders(name)
    ids = numpy.random.default_rng(0).integers(51_000, size=70_000)
    assert decode(ids) == reference.decode(ids.tolist(), skip_special_tokens=False)


def test_byte_level_tokenizer_round_trips_text(spark):
    path = str(tokenizer_path("byte_bpe_50k.json"))
    decoded = decode_documents(
        encode_documents(make_documents(spark, EDGE_CASE_TEXTS), path), path
    )
    assert collect_by_id(decoded, "decoded") == [text or "" for text in EDGE_CASE_TEXTS]


def test_rejects_unsupported_tokenizer():
    spec = json.loads(tokenizer_path(TOKENIZER_FILES[0]).read_text())
    with pytest.raises(ValueError, match="byte-level"):
        read_vocabulary(json.dumps(spec | {"pre_tokenizer": {"type": "Whitespace"}}))
