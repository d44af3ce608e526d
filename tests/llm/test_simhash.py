import random
from collections import Counter
from itertools import combinations

import numpy as np
import pytest
import xxhash

from tests.llm.support import (
    best_id,
    documents,
    edge_case_rows,
    random_sentence,
    read_texts_by_id,
)
from tests.support import bag, create_df
from tillhouse.llm.golay import decode, fuzzy_keys
from tillhouse.llm.queries import near_duplicates
from tillhouse.llm.simhash import (
    drop_near_duplicates,
    group_near_duplicates,
    link_fingerprints,
)
from tillhouse.operators.graphs import connected_components


def simhash(text: str | None) -> int:
    words = (text or "").encode().lower().split()
    shingles = [
        words[start : start + 3] for start in range(max(len(words) - 2, bool(words)))
    ]
    hashes = [
        xxhash.xxh64(b" ".join(shingle), seed=42).intdigest() for shingle in shingles
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def signed(value: int) -> int:
    return value - (value >> 63 << 64)


def brute_force_components(
    fingerprints, max_distance: int = 3
) -> dict[int, frozenset[int]]:
    components = {fingerprint: frozenset([fingerprint]) for fingerprint in fingerprints}
    for left, right in combinations(list(components), 2):
        if (left ^ right).bit_count() <= max_distance and right not in components[left]:
            merged = components[left] | components[right]
            components |= dict.fromkeys(merged, merged)
    return components


def brute_force_near_duplicates(rows) -> list[tuple[int | None, int, int | None]]:
    fingerprints = [(doc_id, simhash(text)) for doc_id, text in rows]
    components = brute_force_components(fp for _, fp in fingerprints)
    return [
        (
            doc_id,
            fp,
            best_id(
                other_id
                for other_id, other_fp in fingerprints
                if other_fp in components[fp]
            ),
        )
        for doc_id, fp in fingerprints
    ]


def test_golay_code_is_perfect():
    words = np.random.default_rng(0).integers(0, 2**23, 200_000)
    codewords = decode(words)
    assert np.bitwise_count(words ^ codewords).max() == 3
    assert (
        len(set(codewords)) == 4096
        and np.bitwise_count(codewords[codewords > 0]).min() == 7
    )


def test_fingerprints_within_hamming_distance_three_share_a_key():
    patterns = [
        sum(1 << bit for bit in bits)
        for num_bits in range(4)
        for bits in combinations(range(64), num_bits)
    ]
    error_masks = np.array(patterns * 3, np.uint64).view(np.int64)
    fingerprints = np.random.default_rng(1).integers(-(2**63), 2**63, len(error_masks))
    keys_by_side = (fuzzy_keys(fingerprints), fuzzy_keys(fingerprints ^ error_masks))
    shared_keys = np.intersect1d(
        *(keys * len(error_masks) + indices for keys, indices in keys_by_side),
        assume_unique=True,
    )
    assert len(set(shared_keys % len(error_masks))) == len(error_masks)


def test_unrelated_fingerprints_have_few_key_collisions():
    keys, _ = fuzzy_keys(np.random.default_rng(2).integers(-(2**63), 2**63, 20_000))
    assert len(keys) < 60 * 20_000 and len(keys) - len(set(keys.tolist())) < 50


@pytest.mark.parametrize(
    ("distance", "crowd"),
    [(3, 2048), (3, 4), (1, 2048)],
    ids=["plain", "crowded", "one_bit"],
)
def test_connected_components_match_brute_force(spark, configure, distance, crowd):
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": "500"})
    rng = random.Random(4)
    fingerprints = {0, 2**64 - 1}
    for _ in range(12):
        fingerprint = rng.getrandbits(64)
        for _ in range(40):
            fingerprint ^= sum(
                1 << bit for bit in rng.sample(range(64), rng.randint(1, 4))
            )
            fingerprints.add(fingerprint)
    edges_df = link_fingerprints(
        create_df(spark, "fingerprint bigint", [(signed(fp),) for fp in fingerprints]),
        distance,
        crowd,
    )
    roots = {
        signed(fp): min(map(signed, component))
        for fp, component in brute_force_components(fingerprints, distance).items()
    }
    assert bag(connected_components(edges_df)) == Counter(
        edge for edge in roots.items() if edge[0] != edge[1]
    )


def test_near_duplicates_query_matches_brute_force(spark, data_root):
    folder = data_root / "sf0.001"
    expected = [
        (doc_id, f"{fp:016x}", canonical_id)
        for doc_id, fp, canonical_id in brute_force_near_duplicates(
            read_texts_by_id(folder).items()
        )
    ]
    assert bag(near_duplicates(spark, str(folder))) == Counter(expected)


def test_groups_edge_case_rows_and_keeps_one_per_group(spark):
    base_text = random_sentence(random.Random(5), 2000)
    rows = [
        *((n, f"{base_text} {n}") for n in range(10)),
        *edge_case_rows(long_words=30_000),
    ]
    input_df = documents(spark, rows)
    expected = brute_force_near_duplicates(rows)
    groups_df = group_near_duplicates(input_df).select(
        "doc_id", "fingerprint", "component_id"
    )
    assert bag(groups_df) == Counter(
        (doc_id, signed(fp), canonical_id) for doc_id, fp, canonical_id in expected
    )

    components = brute_force_components(fp for _, fp, _ in expected)
    canonical_ids = {components[fp]: canonical_id for _, fp, canonical_id in expected}
    deduped_rows = bag(drop_near_duplicates(input_df))
    assert deduped_rows <= bag(input_df) and Counter(
        row[0] for row in deduped_rows.elements()
    ) == Counter(canonical_ids.values())


def test_handles_empty_input_and_rejects_out_of_range_distance(spark):
    assert group_near_duplicates(documents(spark, [])).isEmpty()
    with pytest.raises(ValueError, match="from 0 to 3"):
        link_fingerprints(create_df(spark, "fingerprint bigint", []), max_distance=4)
