import zlib
from itertools import accumulate, pairwise

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from resultframe.llm import direct_codes, tokens
from tests.llm import plain

TEXT_FRAGMENTS = [
    *"aB7\0",
    "'s",
    "'",
    " ",
    "  ",
    "\n",
    "\t",
    ".",
    ",",
    "é",
    "×",
    "漢",
    "\u00a0",
    "\u2028",
    "<|endoftext|>",
]


def sort_by_stream_order(rows: list[dict]) -> list[dict]:
    def sort_key(row: dict) -> tuple:
        return (
            row["doc_id"] is None,
            row["doc_id"],
            zlib.crc32((row["text"] or "").encode()),
            row["text"] or "",
        )

    return sorted(rows, key=sort_key)


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_cached_word_encoding_matches_reference_token_ids(name, monkeypatch):
    monkeypatch.setattr(tokens, "SLICE_BYTES", 5_000)
    monkeypatch.setattr(tokens, "REMEMBERED_IDS", 20_000)
    monkeypatch.setattr(tokens, "TABLE_BITS", 8)
    rng = np.random.default_rng(0)
    texts = ["".join(rng.choice(TEXT_FRAGMENTS, size % 30)) for size in range(3_000)]
    batches = [
        pa.record_batch({"doc_id": range(len(batch)), "text": batch})
        for batch in (texts, [""])
    ]
    encoded = tokens.encode_batches(
        {"definition": plain.get_tokenizer_path(name).read_text()}, 0, batches
    )
    actual = [
        ids[start:end].tolist()
        for _, ids, offsets in encoded
        for start, end in pairwise(offsets)
    ]
    assert actual == [plain.token_ids(text, name) for text in [*texts, ""]]


@settings(deadline=None)
@given(
    st.lists(
        st.integers(0, 32).flatmap(lambda bits: st.integers(0, 2**bits - 1)), min_size=1
    ),
    st.integers(1, 200),
)
def test_direct_codes_round_trip_with_sequential_and_random_access(values, n_repeats):
    ids = np.array(values * n_repeats, "<u4")
    levels = direct_codes.encode(ids)
    indices = np.random.default_rng(0).permutation(len(ids))
    assert (direct_codes.decode(levels, len(ids)) == ids).all()
    assert (direct_codes.access(levels, indices) == ids[indices]).all()


def test_direct_codes_compress_skewed_ids_using_multiple_levels():
    ids = np.minimum(np.random.default_rng(0).zipf(1.3, 50_000), 50_000).astype("<u4")
    levels = direct_codes.encode(ids)
    n_bytes = sum(
        len(level[field])
        for level in levels
        for field in ("chunks", "continues", "ranks")
    )
    assert len(levels) > 2 and 8 * n_bytes < 9 * len(ids)
