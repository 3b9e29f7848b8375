"""Encode batches of texts as token ids using a Hugging Face ``tokenizers`` file."""

from __future__ import annotations

import json
import os
from collections.abc import Callable, Sequence
from functools import cache, partial
from itertools import chain
from operator import attrgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from cellwatch.files import Folder
from cellwatch.llm.words import (
    RaggedArray,
    WordSpans,
    sizes_to_offsets,
    concat_ranges,
    split_words,
)

TOKENIZER_DIR_ENV_VAR = "TOKENIZER_DIR"
TOKEN_DTYPE = np.dtype("<u4")

_CACHE_SLOTS = 2**21
_CACHE_TOKENS = 2**23
_END_OF_LATIN = 0x250

# A tokenizer pipeline known to be case-insensitive and to process each word independently: NFC
# normalization, whitespace collapsing and lowercasing, then a split into letters, digits and symbols.
_WORD_NORMALIZERS = [
    {"type": "NFC"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "Lowercase"},
]
_PRE_TOKENIZER_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
_WORD_PRE_TOKENIZERS = [
    {
        "type": "Split",
        "pattern": {"Regex": _PRE_TOKENIZER_PATTERN},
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


def read_tokenizer(spark: SparkSession, name: str, folder: str | None = None) -> str:
    """Read a tokenizer's JSON from any folder Spark can access (default: ``$TOKENIZER_DIR``)."""
    if folder is None:
        if TOKENIZER_DIR_ENV_VAR not in os.environ:
            raise ValueError(
                f"name the folder of {name}, or set {TOKENIZER_DIR_ENV_VAR}"
            )
        folder = os.environ[TOKENIZER_DIR_ENV_VAR]
        folder = folder if "://" in folder else f"file://{os.path.abspath(folder)}"
    return Folder(spark, folder).read_text(name)


def make_encoder(tokenizer_json: str) -> Callable[[pa.Array], RaggedArray]:
    """Return a function that encodes full texts as token ids without adding special tokens.

    If the config shows that the tokenizer processes words independently, token ids are cached per
    distinct word, which is about ten times faster. Other tokenizers, and any text containing an
    added token, fall back to full-text encoding. Both paths produce the same ids.
    """
    # Each task has one core, so the library's thread pool would only take CPU from other tasks.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    config = json.loads(tokenizer_json) | {"truncation": None, "padding": None}
    added_tokens = [token["content"] for token in config["added_tokens"]]
    get_full_tokenizer = cache(partial(Tokenizer.from_str, json.dumps(config)))

    def encode_uncached(texts: pa.Array) -> RaggedArray:
        return _to_ragged(_encode(get_full_tokenizer(), texts.to_pylist()))

    if not _is_word_cacheable(config):
        return encode_uncached
    word_cache = _WordCache(
        Tokenizer.from_str(json.dumps(config | {"added_tokens": []}))
    )

    def encode(texts: pa.Array) -> RaggedArray:
        has_added_token = np.zeros(len(texts), bool)
        for token in added_tokens:
            has_added_token |= pc.match_substring(texts, token).to_numpy(
                zero_copy_only=False
            )
        if not has_added_token.any():
            return word_cache.encode(texts)
        cached = word_cache.encode(texts.filter(~has_added_token))
        uncached = encode_uncached(texts.filter(has_added_token))
        sizes = np.concatenate([cached.sizes, uncached.sizes])
        combined = RaggedArray(
            np.concatenate([cached.values, uncached.values]), sizes_to_offsets(sizes)
        )
        return combined.take(np.argsort(np.argsort(has_added_token, kind="stable")))

    return encode


def _is_word_cacheable(parts: dict) -> bool:
    """Return whether this tokenizer config allows token ids to be cached per word.

    Added tokens that are matched after normalization rule out caching, because they cannot be
    detected in the raw text.
    """
    return (
        parts["normalizer"] == {"type": "Sequence", "normalizers": _WORD_NORMALIZERS}
        and parts["pre_tokenizer"]
        == {"type": "Sequence", "pretokenizers": _WORD_PRE_TOKENIZERS}
        and not parts["model"].get("dropout")
        and not any(token["normalized"] for token in parts["added_tokens"])
    )


class _WordCache:
    """A fixed-size, direct-mapped cache of token ids, keyed by 64-bit word hash."""

    def __init__(self, tokenizer: Tokenizer) -> None:
        self._tokenizer = tokenizer
        # Disable the model's own cache: it would never be hit, and its memory outlives the model.
        if resize_cache := getattr(tokenizer.model, "_resize_cache", None):
            resize_cache(0)
        self._spelling = _build_latin_char_map(tokenizer)
        self._letters = frozenset(map(chr, self._spelling))
        self._slots = np.zeros(
            _CACHE_SLOTS, [("hash", "u8"), ("start", "i4"), ("size", "i4")]
        )
        self._ids = np.empty(_CACHE_TOKENS, TOKEN_DTYPE)
        self._used = 0

    def encode(self, texts: pa.Array) -> RaggedArray:
        if self._used >= _CACHE_TOKENS:
            self._slots.fill(0)
            self._used = 0
        words = _split_normalized_words(texts)
        hashes = words.hashes()
        slots = (hashes.values & np.uint64(_CACHE_SLOTS - 1)).view(np.int64)
        entries = self._slots.take(slots)
        misses = np.flatnonzero(entries["hash"] != hashes.values)
        _, first_indices, inverse = np.unique(
            hashes.values[misses], return_index=True, return_inverse=True
        )
        unique_misses = misses[first_indices]
        new_entries = self._store(
            hashes.values[unique_misses], self._tokenize(words, unique_misses)
        )
        self._slots[slots[unique_misses]], entries[misses] = (
            new_entries,
            new_entries[inverse],
        )
        ids = self._ids.take(concat_ranges(entries["start"], entries["size"]))
        return RaggedArray(ids, sizes_to_offsets(entries["size"])[hashes.offsets])

    def _tokenize(self, words: WordSpans, indices: np.ndarray) -> RaggedArray:
        spans = zip(
            words.starts[indices].tolist(), words.lengths[indices].tolist(), strict=True
        )
        decoded_words = [
            words.data[start : start + length].decode() for start, length in spans
        ]
        latin_mask = list(map(self._letters.issuperset, decoded_words))
        fallback_words = [
            word for word, is_latin in zip(decoded_words, latin_mask) if not is_latin
        ]
        fallback_ids = iter(_encode(self._tokenizer, fallback_words))
        tokenize = self._tokenizer.model.tokenize
        ids, offsets, get_id = [], [0], attrgetter("id")
        for word, is_latin in zip(decoded_words, latin_mask):
            ids += (
                map(get_id, tokenize(word.translate(self._spelling)))
                if is_latin
                else next(fallback_ids)
            )
            offsets.append(len(ids))
        return RaggedArray(np.array(ids, TOKEN_DTYPE), np.array(offsets))

    def _store(self, hashes: np.ndarray, ids: RaggedArray) -> np.ndarray:
        start, self._used = self._used, self._used + len(ids.values)
        if self._used > len(self._ids):
            self._ids = np.resize(self._ids, self._used)
        self._ids[start : self._used] = ids.values
        entries = np.empty(len(hashes), self._slots.dtype)
        entries["hash"], entries["size"] = hashes, ids.sizes
        entries["start"] = start + ids.offsets[:-1]
        return entries


def _build_latin_char_map(tokenizer: Tokenizer) -> dict[int, str]:
    """Map each Latin letter that does not split a word to its normalized, pre-tokenized form.

    Words made only of these letters can be passed directly to the tokenizer's model, which takes a
    third of the time.
    """
    if tokenizer.normalizer is None or tokenizer.pre_tokenizer is None:
        return {}
    char_map = {}
    for letter in filter(str.isalpha, map(chr, range(_END_OF_LATIN))):
        normalized = tokenizer.normalizer.normalize_str(f"a{letter}a")
        (piece, _), *extra_pieces = tokenizer.pre_tokenizer.pre_tokenize_str(normalized)
        if not extra_pieces and piece[0] == piece[-1] == "a":
            char_map[ord(letter)] = piece[1:-1]
    return char_map


def _split_normalized_words(texts: pa.Array) -> WordSpans:
    """Split into words, lowercasing the first letter and separating a trailing comma or period."""
    words = split_words(texts)
    data = np.frombuffer(words.data, np.uint8).copy()
    first = words.starts
    last = words.starts + words.lengths - 1
    # An uppercase letter before a combining mark may compose differently from its lowercase form.
    data[first[_in_char_range(data[first], "A", "Z") & (data[first + 1] < 128)]] += ord(
        "a"
    ) - ord("A")
    ends_with_punct = (data[last] == ord(".")) | (data[last] == ord(","))
    # In UTF-8, the letters U+00DF to U+00FF are C3 9F to C3 BF; C3 B7 is the division sign.
    prev_byte = data[last - 1]
    is_accented = (data[last - 2] == 0xC3) & (prev_byte >= 0x9F) & (prev_byte != 0xB7)
    should_split = ends_with_punct & (_in_char_range(prev_byte, "a", "z") | is_accented)
    insert_at = np.flatnonzero(should_split) + 1
    starts = np.insert(first, insert_at, last[should_split])
    lengths = np.insert(words.lengths - should_split, insert_at, 1)
    return WordSpans(data.tobytes(), starts, lengths, words.text_starts)


def _in_char_range(codes: np.ndarray, low: str, high: str) -> np.ndarray:
    return (codes >= ord(low)) & (codes <= ord(high))


def _encode(tokenizer: Tokenizer, texts: list[str]) -> list[list[int]]:
    return [
        encoding.ids
        for encoding in tokenizer.encode_batch_fast(texts, add_special_tokens=False)
    ]


def _to_ragged(id_lists: Sequence[list[int]]) -> RaggedArray:
    return RaggedArray(
        np.fromiter(chain.from_iterable(id_lists), TOKEN_DTYPE),
        sizes_to_offsets(list(map(len, id_lists))),
    )
