"""Byte-pair encoding (BPE) by greedy longest match with backtracking, without applying merges.

A token sequence is a valid BPE encoding if and only if every adjacent pair of tokens is. The encoder
therefore takes the longest Aho-Corasick match at each position, falls back to shorter matches until
one is compatible with the previous token, and backtracks if none is. Each prefix has exactly one
valid encoding, so no position is reached twice and encoding runs in linear time.
"""

import gc
import json
import math
import re
from collections.abc import Iterable, Iterator, Sequence
from itertools import pairwise

import numpy
import pyarrow
import tokenizers
from pyarrow.compute import ascii_split_whitespace
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopwatch.llm.automaton import NONE, Automaton, PairCache
from shopwatch.llm.documents import text_bytes, with_fields
from shopwatch.llm.tasks import map_to_struct, iter_chunks
from shopwatch.sources.files import FileSystem

# Byte-level vocabularies map these bytes to themselves, and the rest to code points from U+0100 onwards.
_PRINTABLE_BYTES = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
_NON_PRINTABLE_BYTES = [byte for byte in range(256) if byte not in _PRINTABLE_BYTES]
_CODE_POINT_TO_BYTE = dict(zip(_PRINTABLE_BYTES, _PRINTABLE_BYTES)) | dict(
    enumerate(_NON_PRINTABLE_BYTES, 256)
)

# Config of tokenizers that lowercase and drop whitespace, and equivalent regexes for Latin-1 words.
_WORD_NORMALIZERS = [
    {"type": "NFC"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "Lowercase"},
]
_WORD_SPLITTERS = [
    {
        "type": "Split",
        "pattern": {
            "Regex": r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
        },
        "behavior": "Removed",
        "invert": True,
    },
    {
        "type": "ByteLevel",
        "add_prefix_space": False,
        "trim_offsets": True,
        "use_regex": False,
    },
]
_LATIN_WORD = re.compile("[!-~À-ÖØ-öø-ÿ]*")
_LATIN_PIECE = re.compile("'s|'t|'re|'ve|'m|'ll|'d|[a-zß-öø-ÿ]+|[0-9]|[^a-zß-öø-ÿ0-9]+")

# Special tokens are prefixed with a byte that never occurs in valid UTF-8.
_SPECIAL_TOKEN_MARKER = b"\xff"
_BINARY_LIST_TYPE = pyarrow.list_(pyarrow.binary())
_BATCH_BYTES, _FEW_PIECES = 4 * 2**20, 32


def encode_documents(
    docs: DataFrame, tokenizer_path: str, decode: bool = False
) -> DataFrame:
    """Tokenize each text into an ``ids`` column. With ``decode``, also add the round-tripped ``decoded`` text.

    The ids match those of the tokenizers library without added special tokens, truncation or padding.
    Null text is treated as empty and yields no ids. Each row is encoded independently, regardless of
    length, so duplicate rows and null document ids need no special handling.
    Empty input yields empty output. Input columns are preserved unless an output column has the same name.
    """
    vocabulary = broadcast_vocabulary(docs.sparkSession, tokenizer_path)

    def encode(rows):
        for _, ids in encode_rows(vocabulary.value, rows):
            yield ids, decode_ids(vocabulary.value, ids) if decode else None

    output_cols = ("ids", "decoded") if decode else ("ids",)
    encoded = map_to_struct(encode, "ids ARRAY<INT>, decoded STRING", text_bytes())
    return with_fields(
        docs, encoded, lambda result: {name: result[name] for name in output_cols}
    )


def decode_documents(df: DataFrame, tokenizer_path: str) -> DataFrame:
    """Decode ``ids`` into a ``decoded`` column, keeping special tokens and skipping null or unknown ids."""
    vocabulary = broadcast_vocabulary(df.sparkSession, tokenizer_path)

    def decode(rows):
        return (
            (decode_ids(vocabulary.value, numpy.array(ids or [], numpy.int64)),)
            for (ids,) in rows
        )

    decoded = map_to_struct(decode, "decoded STRING", F.array_compact("ids"))
    return with_fields(df, decoded, lambda result: {"decoded": result["decoded"]})


def broadcast_vocabulary(spark: SparkSession, tokenizer_path: str) -> Broadcast:
    """Load a tokenizer file and broadcast its lookup tables, whose size is independent of the corpus."""
    return spark.sparkContext.broadcast(
        read_vocabulary(FileSystem(spark).read_text(tokenizer_path))
    )


def read_vocabulary(tokenizer_json: str) -> dict:
    """Parse a byte-level BPE tokenizer's JSON into lookup tables. An end-of-word suffix is optional."""
    spec = json.loads(tokenizer_json)
    _check_supported(spec)
    ids = spec["model"]["vocab"]
    suffix = spec["model"].get("end_of_word_suffix") or ""
    special_tokens = {token["content"]: token["id"] for token in spec["added_tokens"]}
    token_symbols = {
        ids[chr(code) + suffix]: chr(byte + 256)
        for code, byte in _CODE_POINT_TO_BYTE.items()
    }
    token_symbols |= {
        ids[chr(code)]: chr(byte) for code, byte in _CODE_POINT_TO_BYTE.items()
    }
    merges = []
    for merge in spec["model"]["merges"]:
        left_text, right_text = merge.split(" ") if isinstance(merge, str) else merge
        left, right, token = (
            ids[left_text],
            ids[right_text],
            ids[left_text + right_text],
        )
        if (
            token in token_symbols
            or left not in token_symbols
            or right not in token_symbols
        ):
            raise ValueError("each merge must make a new token from earlier ones")
        token_symbols[token] = token_symbols[left] + token_symbols[right]
        merges.append((left, right, token))
    for text, token in special_tokens.items():
        token_symbols[token] = "".join(
            map(chr, _to_symbols([_SPECIAL_TOKEN_MARKER + text.encode()], bool(suffix)))
        )
    token_bytes = [b""] * (1 + max((ids | special_tokens).values()))
    for text, token in (ids | special_tokens).items():
        token_bytes[token] = (
            text.translate(_CODE_POINT_TO_BYTE).encode("latin-1")
            if spec["decoder"]
            else f"{text} ".encode()
        )
    steps = (spec["normalizer"] or {}).get("normalizers"), spec["pre_tokenizer"].get(
        "pretokenizers"
    )
    return {
        "spelling": token_symbols,
        "merges": merges,
        "special": special_tokens,
        "word_ends": bool(suffix),
        "by_words": steps == (_WORD_NORMALIZERS, _WORD_SPLITTERS),
        "splitter": json.dumps(
            spec
            | {"added_tokens": [], "model": {"type": "BPE", "vocab": {}, "merges": []}}
        ),
        "token_bytes": numpy.frombuffer(b"".join(token_bytes), numpy.uint8),
        "offsets": _lengths_to_offsets([len(data) for data in token_bytes]),
        "separator": b"" if spec["decoder"] else b" ",
    }


def encode_rows(
    vocabulary: dict, rows: Iterable[tuple]
) -> Iterator[tuple[tuple, numpy.ndarray]]:
    """Yield each row with the token ids of the UTF-8 text in its last field.

    Each worker caches its encoder in the broadcast vocabulary.
    """
    for chunk in iter_chunks(rows, _BATCH_BYTES):
        if "encoder" not in vocabulary:
            # The encoder from this worker's previous job has a reference cycle and would otherwise stay in memory.
            gc.collect()
            vocabulary["encoder"] = Encoder(vocabulary)
        yield from zip(chunk, vocabulary["encoder"].encode([row[-1] for row in chunk]))
        pyarrow.default_memory_pool().release_unused()


class Encoder:
    """Batch BPE encoder. Only Unicode normalization and pre-tokenization are delegated to ``tokenizers``."""

    def __init__(self, vocabulary: dict) -> None:
        token_symbols = vocabulary["spelling"]
        merges = vocabulary["merges"]
        self._word_ends = vocabulary["word_ends"]
        self._by_words = vocabulary["by_words"]
        self._splitter = tokenizers.Tokenizer.from_str(vocabulary["splitter"])
        special_tokens = sorted(vocabulary["special"], key=len, reverse=True)
        self._special = re.compile(
            f"({'|'.join(map(re.escape, special_tokens)) or '(?!)'})"
        )
        self._pair_rank = {
            (left, right): rank for rank, (left, right, _) in enumerate(merges)
        }
        self._origin = {
            token: (rank, left, right)
            for rank, (left, right, token) in enumerate(merges)
        }
        self._compatible = PairCache(self._stay_apart)

        # A token that BPE would not produce from its own text is unreachable in any encoding.
        reachable = token_symbols.keys() - self._origin.keys()
        for rank, (left, right, token) in enumerate(merges):
            if (
                left in reachable
                and right in reachable
                and self._stay_apart(left, right, rank)
            ):
                reachable.add(token)
        self._automaton = Automaton(
            {token_symbols[token]: token for token in reachable}
        )
        self._length, self._shorter = numpy.full((2, 1 + max(token_symbols)), NONE)
        for token in reachable:
            self._length[token], self._shorter[token] = len(
                token_symbols[token]
            ), self._automaton.shorter(token_symbols[token])

    def encode(self, texts: Sequence[bytes]) -> Iterator[numpy.ndarray]:
        """Return the token ids of each UTF-8 text.

        Each distinct word is pre-tokenized into pieces once, and each distinct piece is encoded once.
        """
        if self._by_words:
            words = ascii_split_whitespace(
                pyarrow.array(texts, pyarrow.binary()).view(pyarrow.string())
            )
        else:
            words = pyarrow.array([[text] for text in texts], _BINARY_LIST_TYPE)
        words, word_indices, text_offsets = _dictionary_encode(words)
        pieces, piece_indices, word_offsets = _dictionary_encode(
            pyarrow.array(map(self._cut, words), _BINARY_LIST_TYPE)
        )
        ids, piece_offsets = self._backtrack(pieces)
        word_offsets = _lengths_to_offsets(numpy.diff(piece_offsets)[piece_indices])[
            word_offsets
        ]
        ids = _gather_slices(ids, piece_offsets, piece_indices)
        return (
            _gather_slices(ids, word_offsets, word_indices[start:end])
            for start, end in pairwise(text_offsets)
        )

    def _cut(self, word: bytes) -> list[str | bytes]:
        text = word.decode(errors="replace")
        if (
            self._by_words
            and _LATIN_WORD.fullmatch(text)
            and not self._special.search(text)
        ):
            return _LATIN_PIECE.findall(text.lower())
        pieces, normalizer = [], self._splitter.normalizer
        for index, part in enumerate(self._special.split(text)):
            if index % 2:
                pieces.append(_SPECIAL_TOKEN_MARKER + part.encode())
            else:
                pre_tokens = self._splitter.pre_tokenizer.pre_tokenize_str(
                    normalizer.normalize_str(part) if normalizer else part
                )
                pieces += [
                    piece.translate(_CODE_POINT_TO_BYTE).encode("latin-1")
                    for piece, _ in pre_tokens
                ]
        return pieces

    def _backtrack(self, pieces: list[bytes]) -> tuple[numpy.ndarray, numpy.ndarray]:
        """Encode all pieces with vectorized backtracking. Return the concatenated ids and per-piece offsets."""
        offsets = _lengths_to_offsets(numpy.fromiter(map(len, pieces), numpy.int64))
        # Append a sentinel so that the end position of the last piece is a valid index.
        matches = self._automaton.longest(_to_symbols([*pieces, b" "], self._word_ends))
        # `selected` holds the tokens chosen so far, indexed by the position of their last symbol.
        lengths = self._length
        fallbacks = self._shorter
        selected = numpy.full(offsets[-1], NONE, numpy.int32)
        start = offsets[:-1]
        end = offsets[1:]
        pos = offsets[:-1]
        token = matches[offsets[:-1]]
        while len(pos) > _FEW_PIECES:
            next_pos = pos + lengths[token]
            is_valid = next_pos <= end
            non_initial = numpy.flatnonzero(is_valid & (pos > start))
            is_valid[non_initial] = self._compatible(
                selected[pos[non_initial] - 1], token[non_initial]
            )
            selected[next_pos[is_valid] - 1] = token[is_valid]
            pos = numpy.where(is_valid, next_pos, pos)
            token = numpy.where(is_valid, matches[pos], fallbacks[token])
            while len(exhausted := numpy.flatnonzero(token == NONE)):
                popped = selected[last := pos[exhausted] - 1]
                selected[last], pos[exhausted], token[exhausted] = (
                    NONE,
                    last + 1 - lengths[popped],
                    fallbacks[popped],
                )
            unfinished = numpy.flatnonzero(pos < end)
            start = start[unfinished]
            end = end[unfinished]
            pos = pos[unfinished]
            token = token[unfinished]
        for piece_state in zip(
            start.tolist(), end.tolist(), pos.tolist(), token.tolist()
        ):
            self._finish(*piece_state, memoryview(matches), memoryview(selected))
        token_ends = numpy.flatnonzero(selected != NONE)
        return selected[token_ends], token_ends.searchsorted(offsets)

    def _finish(
        self,
        start: int,
        end: int,
        pos: int,
        token: int,
        matches: memoryview,
        selected: memoryview,
    ) -> None:
        """Finish one piece with scalar backtracking, which is faster when only a few long pieces remain."""
        lengths = memoryview(self._length)
        fallbacks = memoryview(self._shorter)
        while pos < end:
            if token == NONE:
                popped, selected[pos - 1] = selected[pos - 1], NONE
                pos = pos - lengths[popped]
                token = fallbacks[popped]
            elif pos + lengths[token] <= end and (
                pos == start or self._stay_apart(selected[pos - 1], token)
            ):
                pos += lengths[token]
                selected[pos - 1], token = token, matches[pos]
            else:
                token = fallbacks[token]

    def _stay_apart(self, left: int, right: int, rank_limit: float = math.inf) -> bool:
        """Check that no merge below ``rank_limit`` crosses the token boundary by undoing both tokens' merges."""
        while self._pair_rank.get((left, right), math.inf) >= rank_limit:
            left_rank, _, left_suffix = self._origin.get(left, (-1, None, None))
            right_rank, right_prefix, _ = self._origin.get(right, (-1, None, None))
            if left_rank > right_rank:
                rank_limit, left = left_rank, left_suffix
            elif right_rank >= 0:
                # Equal-rank merges apply left to right, so the one across the boundary takes precedence.
                rank_limit, right = right_rank + 1, right_prefix
            else:
                return True
        return False


def decode_ids(vocabulary: dict, ids: numpy.ndarray) -> str:
    """Decode token ids by offset lookup in a single byte buffer. Invalid UTF-8 is replaced with U+FFFD."""
    offsets = vocabulary["offsets"]
    text = _gather_slices(
        vocabulary["token_bytes"], offsets, ids[(ids >= 0) & (ids < len(offsets) - 1)]
    ).tobytes()
    return text.removesuffix(vocabulary["separator"]).decode(errors="replace")


def _gather_slices(
    values: numpy.ndarray, offsets: numpy.ndarray, indices: numpy.ndarray
) -> numpy.ndarray:
    """Concatenate ``values[offsets[i]:offsets[i + 1]]`` for each ``i`` in ``indices``."""
    if len(indices) > 2**16:
        return numpy.concatenate(
            [
                _gather_slices(values, offsets, half)
                for half in numpy.array_split(indices, 2)
            ]
        )
    ends = offsets[1:].take(indices)
    lengths = ends - offsets.take(indices)
    shifts = numpy.repeat(ends - lengths.cumsum(), lengths)
    return values.take(shifts + numpy.arange(len(shifts)))


def _lengths_to_offsets(lengths: Sequence[int]) -> numpy.ndarray:
    return numpy.append(0, numpy.cumsum(lengths))


def _dictionary_encode(
    lists: pyarrow.ListArray,
) -> tuple[list[bytes], numpy.ndarray, numpy.ndarray]:
    """Dictionary-encode the flattened lists. Return the distinct values, each item's index and the list offsets."""
    items = lists.flatten().view(pyarrow.binary()).dictionary_encode()
    return (
        items.dictionary.to_numpy(zero_copy_only=False).tolist(),
        items.indices.to_numpy(),
        lists.offsets.to_numpy(),
    )


def _to_symbols(pieces: list[bytes], mark_word_ends: bool) -> numpy.ndarray:
    """Concatenate the pieces into a symbol array. With ``mark_word_ends``, add 256 to each piece's last byte."""
    symbols = numpy.frombuffer(b"".join(pieces), numpy.uint8).astype(numpy.uint16)
    symbols[numpy.fromiter(map(len, pieces), numpy.int64).cumsum() - 1] += (
        256 * mark_word_ends
    )
    return symbols


def _check_supported(spec: dict) -> None:
    model = spec["model"]
    pre_tokenizer = spec["pre_tokenizer"] or {}
    if (
        model["type"] != "BPE"
        or any(
            model.get(option)
            for option in ("dropout", "continuing_subword_prefix", "ignore_merges")
        )
        or pre_tokenizer.get("pretokenizers", [pre_tokenizer])[-1].get("type")
        != "ByteLevel"
        or (spec["decoder"] and spec["decoder"]["type"] != "ByteLevel")
        or any(
            token[flag]
            for token in spec["added_tokens"]
            for flag in ("single_word", "lstrip", "rstrip", "normalized")
        )
    ):
        raise ValueError("only plain byte-level BPE tokenizers are supported")
