"""Count tokens exactly with an Arrow UDF that returns one count per text rather than the token ids.

Spark sizes batches by row count, so each task re-chunks them into batches of roughly equal byte size. A text that spans
a chunk boundary is split at a guaranteed token boundary, so the counts of its parts sum to the exact total and
tokenizer memory does not depend on the longest text. No shuffle is needed.
"""

import base64
import json
import re
import unicodedata
from itertools import pairwise

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    lit,
    make_valid_utf8,
    octet_length,
)
from sentencepiece import SentencePieceProcessor

from resultframe.llm.batches import iter_text_chunks
from resultframe.llm.expressions import text_or_empty
from resultframe.llm.tokens import CachingEncoder, resolve_tokenizer_path

BATCH_BYTES = 2**19
# Pre-tokenization regex of plain byte-level BPE. Also used for tiktoken files, which contain only merge ranks.
BYTE_LEVEL_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)

# Chinese and Japanese punctuation, and the kana, ideographs and Hangul that are letters in every Unicode version.
_CJK_PUNCTUATION = "、。，！？"
_CJK_LETTERS = r"ぁ-ゔァ-ヺ一-龥가-힣"
# Characters after which BYTE_LEVEL_PATTERN always splits. Surrogates represent the bytes of a truncated character.
_BYTE_LEVEL_SPLIT_PATTERN = re.compile(
    rf"[^\s\udc80-\udcff](?=[ \t\r\n])|[A-Za-z0-9{_CJK_LETTERS}](?=[.,{_CJK_PUNCTUATION}])"
)
# Pre-tokenizers in a ``tokenizers`` definition that split on all whitespace and discard it.
_WHITESPACE_PRE_TOKENIZERS = [
    {"type": "Whitespace"},
    {"type": "WhitespaceSplit"},
    {"type": "BertPreTokenizer"},
    {
        "type": "Split",
        "pattern": {
            "Regex": r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
        },
        "behavior": "Removed",
        "invert": True,
    },
]
# The normaliser that collapses whitespace to one space, and the step types that process a word regardless of context.
_COLLAPSE_WHITESPACE_NORMALISER = {
    "type": "Replace",
    "pattern": {"Regex": r"\s+"},
    "content": " ",
}
_WORD_LEVEL_NORMALISERS = {
    "NFC",
    "NFD",
    "NFKC",
    "NFKD",
    "Lowercase",
    "StripAccents",
    "BertNormalizer",
}
_WORD_LEVEL_PRE_TOKENIZERS = {"ByteLevel", "Digits", "Punctuation"}
# Characters of context passed to a SentencePiece normaliser on each side of a split point.
_CONTEXT_LENGTH = 4
_MAX_CONTINUATION_BYTES = 3


def count_tokens(
    docs: DataFrame, tokenizer_path: str | None = None, limit: int = 1024
) -> DataFrame:
    """Return doc_id, n_bytes (UTF-8), n_tokens and over_limit (more than ``limit`` tokens) for each row.

    Null text is treated as empty and has no tokens. Each row is counted independently, including duplicates and rows
    with a null id. Other columns are ignored, and empty input returns no rows.
    """
    n_tokens = token_count_column(docs.sparkSession, col("text"), tokenizer_path)
    n_bytes = octet_length(text_or_empty()).cast("long")
    counts = docs.select("doc_id", n_bytes.alias("n_bytes"), n_tokens.alias("n_tokens"))
    return counts.withColumn("over_limit", col("n_tokens") > limit)


def token_count_column(
    spark: SparkSession, text: Column, tokenizer_path: str | None = None
) -> Column:
    """Return the token count of a text column, excluding BOS and EOS tokens. Invalid UTF-8 counts as U+FFFD.

    A ``.model`` file is loaded with sentencepiece, a ``.tiktoken`` file with tiktoken and ``BYTE_LEVEL_PATTERN``, and
    any other file with tokenizers. The default path comes from ``resolve_tokenizer_path``.
    """
    path = resolve_tokenizer_path(tokenizer_path)
    batch_bytes = BATCH_BYTES
    broadcast = spark.sparkContext.broadcast({"definition": path.read_bytes()})
    counter_cls = {".model": _SentencePieceCounter, ".tiktoken": _TiktokenCounter}.get(
        path.suffix, _TokenizersCounter
    )

    def lengths(texts: pa.Array) -> pa.Array:
        # Workers reuse a broadcast value across tasks, so cache the loaded tokenizer in it.
        cache = broadcast.value
        if "counter" not in cache:
            cache["counter"] = counter_cls(cache["definition"])
        return pa.array(_count_tokens_batched(cache["counter"], texts, batch_bytes))

    # Mark the UDF nondeterministic, or the optimiser inlines it into every filter on its result and encodes twice.
    return arrow_udf(lengths, "long").asNondeterministic()(
        make_valid_utf8(coalesce(text, lit("")))
    )


class _TokenizersCounter:
    """Token counter for ``tokenizers`` definitions.

    Texts are split only for plain byte-level BPE and for tokenizers that discard whitespace, and only if no added
    token could span a split point.
    """

    def __init__(self, definition: bytes):
        self._encoder = CachingEncoder(definition.decode())
        config = json.loads(definition)
        added_chars = "".join(
            token["content"] for token in config.get("added_tokens", [])
        )
        self._is_byte_level = self._encoder.by_word and set(added_chars).isdisjoint(
            _CJK_PUNCTUATION
        )
        self._drops_spaces = _splits_on_whitespace(config) and not re.search(
            r"\s", unicodedata.normalize("NFKD", added_chars)
        )

    def find_cut(self, data: bytes) -> int | None:
        if self._drops_spaces:
            return (match := re.search(rb"[ \t\r\n]", data)) and match.end()
        return _find_byte_level_split(data) if self._is_byte_level else None

    def lengths(self, chunks: pa.Array, before: str) -> np.ndarray:
        return self._encoder.lengths(chunks)


class _TiktokenCounter:
    def __init__(self, definition: bytes):
        ranks = {
            base64.b64decode(token): int(rank)
            for token, rank in map(bytes.split, definition.splitlines())
        }
        self._encoding = tiktoken.Encoding(
            "own", pat_str=BYTE_LEVEL_PATTERN, mergeable_ranks=ranks, special_tokens={}
        )

    def find_cut(self, data: bytes) -> int | None:
        return _find_byte_level_split(data)

    def lengths(self, chunks: pa.Array, before: str) -> np.ndarray:
        return np.fromiter(
            (
                len(self._encoding.encode_ordinary(chunk))
                for chunk in chunks.to_pylist()
            ),
            np.int64,
        )


class _SentencePieceCounter:
    """Token counter that splits text, in any script, between two characters never adjacent in a vocabulary piece.

    SentencePiece treats the start of a text specially, so a continuation chunk is encoded with its preceding
    characters (``before``) as a prefix, whose token count is then subtracted.
    """

    def __init__(self, definition: bytes):
        self._model = model = SentencePieceProcessor(model_proto=definition)
        self._joined = {
            pair
            for piece_id in range(len(model))
            for pair in pairwise(model.id_to_piece(piece_id))
        }

    def find_cut(self, data: bytes) -> int | None:
        text = _decode_utf8(data)
        margin = _CONTEXT_LENGTH + _MAX_CONTINUATION_BYTES
        split_points = (
            pos
            for pos in range(margin, len(text) - margin)
            if self._parts_at(text, pos)
        )
        return next((_n_bytes(text[:pos]) for pos in split_points), None)

    def _parts_at(self, text: str, pos: int) -> bool:
        """Return whether the character before ``pos`` is unchanged by normalisation and no piece joins it to the next."""
        prev_char = text[pos - 1]
        if prev_char in " ▁" or (prev_char, text[pos]) in self._joined:
            return False
        left, window = (
            self._model.normalize(text[pos - _CONTEXT_LENGTH : end])
            for end in (pos, pos + _CONTEXT_LENGTH)
        )
        is_stable = (
            left.endswith(prev_char)
            and window.startswith(left)
            and len(window) > len(left) + 1
        )
        return is_stable and (prev_char, window[len(left)]) not in self._joined

    def lengths(self, chunks: pa.Array, before: str) -> np.ndarray:
        first, *rest = chunks.to_pylist()
        counts = np.fromiter(
            map(
                len, self._model.encode([before, before + first, *rest], num_threads=1)
            ),
            np.int64,
        )
        counts[1] -= counts[0]
        return counts[1:]


def _count_tokens_batched(
    counter: _TokenizersCounter | _TiktokenCounter | _SentencePieceCounter,
    texts: pa.Array,
    batch_bytes: int,
) -> np.ndarray:
    totals = np.zeros(len(texts), np.int64)
    context = ""
    for rows, chunks, is_continuation in iter_text_chunks(
        texts, batch_bytes, counter.find_cut
    ):
        totals[rows] += counter.lengths(
            chunks, before=context if is_continuation else ""
        )
        context = chunks[-1].as_py()[-_CONTEXT_LENGTH:]
    return totals


def _splits_on_whitespace(config: dict) -> bool:
    """Return whether encoding a text is equivalent to encoding each whitespace-separated word independently."""

    def get_steps(stage: str, sequence_key: str) -> list[dict]:
        return step.get(sequence_key, [step]) if (step := config.get(stage)) else []

    normalisers = get_steps("normalizer", "normalizers")
    pre_tokenizers = get_steps("pre_tokenizer", "pretokenizers")
    return (
        all(
            step["type"] in _WORD_LEVEL_NORMALISERS
            or step == _COLLAPSE_WHITESPACE_NORMALISER
            for step in normalisers
        )
        and any(step in _WHITESPACE_PRE_TOKENIZERS for step in pre_tokenizers[:1])
        and all(
            step["type"] in _WORD_LEVEL_PRE_TOKENIZERS for step in pre_tokenizers[1:]
        )
    )


def _find_byte_level_split(data: bytes) -> int | None:
    match = _BYTE_LEVEL_SPLIT_PATTERN.search(text := _decode_utf8(data))
    return match and _n_bytes(text[: match.end()])


def _decode_utf8(data: bytes) -> str:
    return data.decode(errors="surrogateescape")


def _n_bytes(text: str) -> int:
    return len(text.encode(errors="surrogateescape"))
