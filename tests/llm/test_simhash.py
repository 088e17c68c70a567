"""Tests for SimHash, pigeonring filtering and connected components against brute-force references."""

import random
import re
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
import xxhash

from starcast.llm import queries
from starcast.llm.components import connected_components
from starcast.llm.simhash import (
    PigeonringFilter,
    drop_near_duplicates,
    group_near_duplicates,
    find_near_duplicate_edges,
)
from tests.llm.support import (
    documents,
    make_edge_case_rows,
    generate_text,
    with_conflicting_columns,
)
from tests.support import read_table, collect_sorted_rows, disable_broadcast_joins


def reference_fingerprint(text):
    lowercased = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lowercased)
    shingles = [
        " ".join(words[i : i + 3]) for i in range(max(len(words) - 2, bool(words)))
    ]
    hashes = [xxhash.xxh64_intdigest(shingle.encode(), 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def brute_force_connected_components(fingerprints: dict) -> dict:
    """Map each ID to its component's minimum ID by comparing all pairs of unsigned fingerprints."""
    values = np.array(list(fingerprints.values()), np.uint64)
    labels = np.array(list(fingerprints))
    adjacency = np.bitwise_count(values[:, None] ^ values) <= 3
    while (
        labels != (new_labels := np.where(adjacency, labels, labels.max()).min(axis=1))
    ).any():
        labels = new_labels
    return dict(zip(fingerprints, labels.tolist()))


@pytest.mark.parametrize(
    "ring",
    [
        PigeonringFilter(),
        PigeonringFilter(3, 4, 1),
        PigeonringFilter(3, 7, 4),
        PigeonringFilter(2, 5, 5),
        PigeonringFilter(0, 1, 1),
    ],
)
def test_pigeonring_filter_has_no_false_negatives(ring):
    bit_positions = (
        c for size in range(ring.distance + 1) for c in combinations(range(64), size)
    )
    differences = np.array(
        [sum(1 << bit for bit in bits) for bits in bit_positions], np.uint64
    )
    passed = np.zeros(len(differences), bool)
    for start, mask in ring.keys():
        is_candidate = differences & np.uint64(mask % 2**64) == 0
        for masks, max_distance in ring.chains():
            is_candidate &= np.bitwise_count(differences & masks[start]) <= max_distance
        passed |= is_candidate
    assert passed.all()


def test_splitting_oversized_buckets_preserves_components(spark):
    rng = random.Random(0)
    centre = rng.getrandbits(64)
    variable_bits = rng.sample(range(64), 30)
    bit_flips = (rng.sample(variable_bits, rng.randint(3, 7)) for _ in range(900))
    cluster = {centre ^ sum(1 << bit for bit in bits) for bits in bit_flips}
    unsigned = np.array(
        [*cluster, *(rng.getrandbits(64) for _ in range(200))], np.uint64
    )
    signed = unsigned.view(np.int64)
    edges = find_near_duplicate_edges(
        spark.createDataFrame(pa.table({"fingerprint": signed})), bucket_limit=16
    )
    actual = dict(connected_components(edges).collect())
    expected = brute_force_connected_components(
        dict(zip(signed.tolist(), unsigned.tolist()))
    )
    assert 100 < len(actual) < 890
    assert actual == {node: root for node, root in expected.items() if node != root}


def test_connected_components_on_long_path_and_large_star(spark):
    path = random.Random(0).sample(range(300), 300)
    pairs = [
        *map(sorted, zip(path, path[1:])),
        *([leaf, 9999] for leaf in range(1000, 3000)),
    ]
    edges = spark.createDataFrame(
        pa.table(dict(zip(["parent", "node"], np.array(pairs).T)))
    )
    expected = dict.fromkeys(range(1, 300), 0) | dict.fromkeys(
        [*range(1001, 3000), 9999], 1000
    )
    assert (
        dict(connected_components(edges).select("node", "parent").collect()) == expected
    )


def test_simhash_groups_query_matches_brute_force(spark, larger_sample_dir):
    texts = read_table(larger_sample_dir, "documents").set_index("doc_id").text
    fingerprints = {
        doc_id: reference_fingerprint(text) for doc_id, text in texts.items()
    }
    roots = brute_force_connected_components(fingerprints)
    expected = [
        (doc_id, f"{value:016x}", roots[doc_id])
        for doc_id, value in fingerprints.items()
    ]
    assert collect_sorted_rows(
        queries.simhash_groups(spark, larger_sample_dir)
    ) == sorted(expected, key=repr)


def test_edge_case_rows_match_reference_fingerprints(spark):
    groups = group_near_duplicates(
        with_conflicting_columns(documents(spark, make_edge_case_rows()))
    ).collect()
    actual = [(row.doc_id, row.fingerprint % 2**64, row.component_id) for row in groups]
    expected = [
        (i, reference_fingerprint(text), 2 if i in (3, 4) else i)
        for i, text, _ in make_edge_case_rows()
    ]
    assert sorted(actual, key=repr) == sorted(expected, key=repr)


def test_drop_near_duplicates_keeps_one_row_per_group(spark):
    duplicates = [
        (100 + i, generate_text(8).upper().replace("É", "é"), "c") for i in range(500)
    ]
    near_duplicate = (11, generate_text(5, 60_000) + " and a little more", "c")
    docs = with_conflicting_columns(
        documents(spark, [*make_edge_case_rows(), *duplicates, near_duplicate])
    )
    with disable_broadcast_joins(spark):
        deduplicated_rows = collect_sorted_rows(drop_near_duplicates(docs))
    assert set(deduplicated_rows) <= set(collect_sorted_rows(docs))
    assert sorted(row[0] for row in deduplicated_rows) == [-9, 1, 2, 5, 6, 6, 100]
    assert drop_near_duplicates(documents(spark, [])).collect() == []
