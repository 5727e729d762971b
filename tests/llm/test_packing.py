import math
from collections import Counter, defaultdict
from itertools import accumulate, combinations, pairwise

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st
from resultframe.llm.packing import best_two_fit
from tests.llm import plain
from tests.support.tables import assert_same_rows


def reference_chunks(rows: list[dict], capacity: int) -> list[dict]:
    chunks = []
    for row in rows:
        ids = plain.token_ids(row["text"])
        for chunk_index, (start, end) in enumerate(
            pairwise([0, *sorted(range(len(ids), 0, -capacity))])
        ):
            metadata = {
                "doc_id": row["doc_id"],
                "piece": chunk_index,
                "start": start,
                "length": end - start,
            }
            chunks.append({**metadata, "ids_crc32": plain.crc32(ids[start:end])})
    return chunks


def assert_valid_packing(
    placements: list[dict], rows: list[dict], capacity: int = 2048
) -> int:
    """Assert that each chunk is packed exactly once, contiguously and within capacity. Return the sequence count."""
    sequences = defaultdict(list)
    for chunk in placements:
        sequences[chunk.pop("sequence_id")].append(
            (chunk.pop("offset"), chunk["length"])
        )
    assert_same_rows(placements, reference_chunks(rows, capacity))
    for chunks in sequences.values():
        offsets, lengths = zip(*sorted(chunks))
        assert [*offsets, sum(lengths)] == list(accumulate(lengths, initial=0)) and sum(
            lengths
        ) <= capacity
    return len(sequences)


def assert_sequences_match_chunks(
    sequences: list[dict], rows: list[dict], capacity: int = 2048
) -> None:
    actual = Counter()
    for sequence in sequences:
        ids, offsets = np.frombuffer(sequence["ids"], "<u4").tolist(), list(
            accumulate(sequence["lengths"], initial=0)
        )
        assert len(ids) == offsets[-1] <= capacity
        actual.update(
            zip(
                sequence["doc_ids"],
                (plain.crc32(ids[start:end]) for start, end in pairwise(offsets)),
            )
        )
    assert actual == Counter(
        (chunk["doc_id"], chunk["ids_crc32"])
        for chunk in reference_chunks(rows, capacity)
    )


def reference_bin_packing(lengths: list[int], capacity: int) -> list[list[int]]:
    unpacked, bins = list(lengths), []
    while unpacked:
        packed = []
        while True:
            for length in sorted(unpacked, reverse=True):
                if sum(packed) + length <= capacity:
                    packed.append(unpacked.pop(unpacked.index(length)))
            available = capacity - sum(packed) + min(packed)
            pairs = [
                pair
                for pair in combinations(unpacked, 2)
                if min(packed) < sum(pair) <= available
            ]
            if not pairs:
                break
            unpacked.append(packed.pop(packed.index(min(packed))))
            best_pair = max(pairs, key=lambda pair: (sum(pair), min(pair)))
            packed += [unpacked.pop(unpacked.index(length)) for length in best_pair]
        bins.append(sorted(packed))
    return bins


@settings(deadline=None, derandomize=True)
@given(st.sets(st.integers(1, 90)))
def test_best_two_fit_matches_reference_for_distinct_lengths(lengths):
    planned = [
        sorted(packed.elements())
        for packed, n in best_two_fit(Counter(lengths), 90)
        for _ in range(n)
    ]
    assert planned == reference_bin_packing(lengths, 90)


def test_best_two_fit_swaps_smallest_chunk_for_pair_to_save_a_bin():
    assert list(best_two_fit({4: 2, 3: 4}, 10)) == [({4: 1, 3: 2}, 2)]
    assert list(best_two_fit({4: 2 * 10**12, 3: 4 * 10**12}, 10)) == [
        ({4: 1, 3: 2}, 2 * 10**12)
    ]


@settings(deadline=None)
@given(st.dictionaries(st.integers(1, 40), st.integers(1, 30)))
def test_best_two_fit_packs_each_chunk_exactly_once(counts):
    packed_counts = Counter()
    for packed, n_bins in best_two_fit(counts, 40):
        assert 0 < sum(packed.elements()) <= 40 and n_bins > 0
        packed_counts.update({length: n * n_bins for length, n in packed.items()})
    assert packed_counts == counts
