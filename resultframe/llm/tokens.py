"""Encode texts to token ids on the executors, using a tokenizer file that only needs to exist on the driver."""

import json
import os
import re
import string
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, make_valid_utf8
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from resultframe.llm.batches import (
    Batches,
    lengths_to_offsets,
    strings_to_buffers,
    ranges,
    mix_hash64,
    buffers_to_strings,
    slice_batches_by_bytes,
)
from resultframe.llm.expressions import text_or_empty

DEFAULT_TOKENIZER = "byte_bpe_50k.json"
SLICE_BYTES = 2**19
TABLE_BITS = 21
REMEMBERED_IDS = 2**23
_LONGEST_KEY = 15
_WORDS_PER_STRING = 256


def resolve_tokenizer_path(path: str | None) -> Path:
    return Path(path) if path else Path(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER)


def broadcast_tokenizer(spark: SparkSession, path: str | None = None) -> Broadcast:
    """Broadcast a ``tokenizers`` file, by default the one in TOKENIZER_DIR. Its size is independent of the data."""
    return spark.sparkContext.broadcast(
        {"definition": resolve_tokenizer_path(path).read_text(encoding="utf-8")}
    )


def sanitize_docs(docs: DataFrame) -> DataFrame:
    """Select doc_id and text, replacing null text with an empty string and invalid UTF-8 with U+FFFD."""
    return docs.select(
        col("doc_id").cast("long"), make_valid_utf8(text_or_empty()).alias("text")
    )


def encode_batches(
    cache: dict, end_id: int, batches: Batches
) -> Iterator[tuple[pa.Array, np.ndarray, np.ndarray]]:
    """Yield doc_ids, their concatenated token ids with ``end_id`` after each document, and the document offsets.

    ``cache`` is the value of the broadcast from ``broadcast_tokenizer``. Workers reuse it across tasks, so the encoder
    is cached in it.
    """
    if "encoder" not in cache:
        cache["encoder"] = CachingEncoder(cache["definition"])
    for batch in slice_batches_by_bytes(batches, SLICE_BYTES):
        ids, bounds = cache["encoder"].encode(batch["text"])
        yield batch["doc_id"], np.insert(ids, bounds[1:], end_id), bounds + np.arange(
            len(bounds)
        )


class CachingEncoder:
    """Tokenizer wrapper that caches token ids per word, provided the tokenizer never merges across words.

    Each hash table slot holds the bytes and length of one short word, and the location of its ids in the id pool.
    """

    def __init__(self, definition: str):
        # Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_padding()
        self._tokenizer.no_truncation()
        self.by_word = _preserves_word_boundaries(json.loads(definition))
        sizes = {
            token_id: len(token)
            for token, token_id in self._tokenizer.get_vocab().items()
        }
        sizes |= {
            token_id: len(token.content.encode())
            for token_id, token in self._tokenizer.get_added_tokens_decoder().items()
        }
        self._token_bytes = np.array(
            [sizes.get(token_id, 0) for token_id in range(max(sizes) + 1)]
        )
        self._forget(0)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and the offsets that delimit each text."""
        if not self.by_word:
            return self._encode_whole(texts)
        entries, word_bounds = self._words_of(texts)
        lengths = entries & 0xFFFFFFFF
        return (
            self._pool.take(ranges(entries >> 32, lengths)),
            lengths_to_offsets(lengths)[word_bounds],
        )

    def lengths(self, texts: pa.Array) -> np.ndarray:
        """Return the token count of each text without concatenating the ids."""
        if not self.by_word:
            encodings = self._tokenizer.encode_batch_fast(
                texts.to_pylist(), add_special_tokens=False
            )
            return np.fromiter(map(len, encodings), np.int64)
        entries, word_bounds = self._words_of(texts)
        return np.diff(lengths_to_offsets(entries & 0xFFFFFFFF)[word_bounds])

    def _words_of(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the pool entry of every word in ``texts`` and the word offsets that delimit each text."""
        data, text_bounds = strings_to_buffers(texts)
        is_boundary = mark_word_starts(data)
        is_boundary[text_bounds] = True
        cuts = np.flatnonzero(is_boundary)
        if self._n_pooled + len(data) > len(self._pool):
            self._forget(len(data))
        return self._look_up(data, cuts), np.searchsorted(cuts, text_bounds)

    def _forget(self, min_capacity: int) -> None:
        self._table = np.zeros((2**TABLE_BITS, 3), np.int64)
        self._pool, self._n_pooled = (
            np.empty(max(REMEMBERED_IDS, min_capacity), "<u4"),
            0,
        )

    def _look_up(self, data: np.ndarray, cuts: np.ndarray) -> np.ndarray:
        """Return each word's pool offset (high 32 bits) and token count (low 32 bits), encoding any cache misses."""
        low, high = _keys(data, cuts)
        slots = (
            mix_hash64((low + high * 0x2545F4914F6CDD1D).view(np.uint64))
            >> (64 - TABLE_BITS)
        ).view(np.int64)
        cached_low, cached_high, entries = self._table.take(slots, axis=0).T
        misses = np.flatnonzero((cached_low != low) | (cached_high != high))

        missed_words = buffers_to_strings(data, cuts).take(misses).dictionary_encode()
        ids, bounds = self._encode_words(missed_words.dictionary)
        self._pool[self._n_pooled : self._n_pooled + len(ids)] = ids
        entries[misses] = ((self._n_pooled + bounds[:-1]) << 32 | np.diff(bounds))[
            missed_words.indices.to_numpy()
        ]
        self._n_pooled += len(ids)
        cacheable = misses[high[misses] >> 56 <= _LONGEST_KEY]
        self._table[slots[cacheable]] = np.stack(
            [low[cacheable], high[cacheable], entries[cacheable]], axis=1
        )
        return entries

    def _encode_words(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Encode words as concatenated strings wherever tokens cannot merge across them, then split ids by byte offset."""
        data, bounds = strings_to_buffers(words)
        split_points = np.union1d(
            bounds[~mark_word_starts(data)[bounds]], bounds[::_WORDS_PER_STRING]
        )
        ids, _ = self._encode_whole(buffers_to_strings(data, split_points))
        return ids, np.searchsorted(lengths_to_offsets(self._token_bytes[ids]), bounds)

    def _encode_whole(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        encodings = self._tokenizer.encode_batch_fast(
            texts.to_pylist(), add_special_tokens=False
        )
        ids = [np.array(encoding.ids, "<u4") for encoding in encodings]
        return np.concatenate([np.empty(0, "<u4"), *ids]), lengths_to_offsets(
            list(map(len, ids))
        )


def _keys(data: np.ndarray, cuts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Pack each word's first 15 bytes and its length, capped at 16, into a cache key of two integers."""
    int64_windows = np.ndarray(
        len(data) + 8, "<i8", np.pad(data, (0, 16)), strides=(1,)
    )
    masks = np.array([(1 << 8 * n) - 1 for n in range(8)] + [-1])
    sizes = np.minimum(np.diff(cuts), _LONGEST_KEY + 1)
    possible_sizes = np.arange(_LONGEST_KEY + 2)
    low = int64_windows[cuts[:-1]] & masks[possible_sizes.clip(0, 8)].take(sizes)
    high = int64_windows[8:][cuts[:-1]] & masks[(possible_sizes - 8).clip(0, 7)].take(
        sizes
    )
    return low, high | sizes << 56


def _preserves_word_boundaries(config: dict) -> bool:
    """Return whether the tokenizer is plain byte-level BPE that splits at every boundary from ``mark_word_starts``."""
    pre_tokenizer = config.get("pre_tokenizer") or {}
    is_plain = (
        pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex")
        and not pre_tokenizer["add_prefix_space"]
    )
    spans_boundaries = any(
        token["lstrip"]
        or token["rstrip"]
        or token["single_word"]
        or re.search(r"[\s.,]", token["content"])
        for token in config.get("added_tokens", [])
    )
    if (
        not is_plain
        or spans_boundaries
        or config.get("normalizer")
        or config["model"].get("type") != "BPE"
    ):
        return False
    has_options = any(
        map(
            config["model"].get,
            ("dropout", "continuing_subword_prefix", "end_of_word_suffix"),
        )
    )
    return (
        not has_options and set(ByteLevel.alphabet()) <= config["model"]["vocab"].keys()
    )


def mark_word_starts(data: np.ndarray) -> np.ndarray:
    """Return a mask of word starts: a space or newline after a visible character, or "." or "," after a letter or digit."""
    is_alphanumeric = np.zeros(256, bool)
    is_alphanumeric[list((string.ascii_letters + string.digits).encode())] = True
    ends_visible_char = (data > 0x20) & (data < 0x7F)
    # Two-byte characters from U+00C0 upwards are never whitespace.
    ends_visible_char[1:] |= (data[:-1] >= 0xC3) & (data[:-1] <= 0xDF)

    starts = np.zeros(len(data) + 1, bool)
    next_bytes = data[1:]
    starts[1:-1] = ends_visible_char[:-1] & (
        (next_bytes == ord(" ")) | (next_bytes == ord("\n"))
    )
    before_punctuation = np.flatnonzero(
        (next_bytes == ord(".")) | (next_bytes == ord(","))
    )
    starts[before_punctuation + 1] = is_alphanumeric[data[before_punctuation]]
    return starts
