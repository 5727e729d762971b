from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest
from resultframe.llm.minhash import SignatureIndex, compute_shingle_sets
from tests.llm import plain


def reference_duplicate_groups(rows: list[dict], n_words: int) -> list[dict]:
    shingle_sets = [plain.build_shingles(row["text"], n_words) for row in rows]
    ids_by_label = defaultdict(set)
    labels = plain.find_connected_components(shingle_sets)
    for row, label in zip(rows, labels):
        ids_by_label[label].add(row["doc_id"])
    component_ids = [
        min(ids_by_label[label] - {None}, default=None) for label in labels
    ]
    return [
        {
            "doc_id": row["doc_id"],
            "n_shingles": len(shingles),
            "component_id": component_id,
            "kept": row["doc_id"] == component_id,
        }
        for row, shingles, component_id in zip(rows, shingle_sets, component_ids)
    ]


def make_templated_text(page_id: int, n_unique_words: int) -> str:
    return " ".join(
        [
            *(f"template{n}" for n in range(103)),
            *(f"page{page_id}-{n}" for n in range(n_unique_words)),
        ]
    )


@pytest.mark.parametrize(
    "index",
    [
        SignatureIndex(),
        SignatureIndex(6, 8, 2, bits=2),
        SignatureIndex(9, 3, 0, bits=8),
    ],
)
def test_signatures_within_max_distance_always_share_a_key(index):
    rng = np.random.default_rng(0)
    for _ in range(200):
        base_signature = rng.integers(0, 2**index.bits, index.n_values).astype("<u2")
        # Worst case: every chunk but one exceeds the per-chunk error tolerance by one.
        chunk_positions = rng.permuted(
            np.arange(index.n_values).reshape(index.n_chunks, -1), axis=1
        )
        error_positions = rng.permutation(
            chunk_positions[:, : index.chunk_errors + 1].ravel()
        )
        signatures = np.stack([base_signature, base_signature, base_signature])
        signatures[1, error_positions[1:]] ^= 1
        signatures[2, error_positions] ^= 1
        keys = index.keys(signatures)
        assert [bool(set(keys[0]) & set(other)) for other in keys] == [
            True,
            True,
            False,
        ]
        assert index.near(signatures)[0].tolist() == [True, True, False]


def test_signature_distances_match_binomial_model_of_miss_rate():
    index = SignatureIndex()
    texts = [
        " ".join(f"{pair}-{n}" for n in range(shift, shift + 90))
        for pair in range(2_000)
        for shift in (0, 10)
    ]
    signatures = index.sign(compute_shingle_sets(pa.array(texts), 1))
    distances = (signatures[::2] != signatures[1::2]).sum(axis=1)
    assert distances.mean() == pytest.approx(
        20, abs=0.3
    ) and distances.std() == pytest.approx(4, abs=0.2)
    assert index.miss_probability(0.8) < 4e-6 and index.miss_probability(0.85) < 2e-9
