"""Tests for SimHash clustering against reference fingerprints and brute-force Hamming distances."""

import random
import re

import pytest
from xxhash import xxh64_intdigest

from crashlake.llm.simhash import (
    drop_near_duplicates,
    link_similar_fingerprints,
    cluster_by_simhash,
)
from tests.llm.support import (
    EDGE_CASE_DOCUMENTS,
    make_document,
    documents,
    random_text,
    with_clashing_columns,
)
from tests.support import bag, brute_force_components, df_from_columns, collect_tuples


def reference_fingerprint(text):
    words = re.findall(
        r"[^\x20\x09-\x0D]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )
    shingles = [
        " ".join(words[start : start + 3])
        for start in range(max(len(words) - 2, min(len(words), 1)))
    ]
    hashes = [xxh64_intdigest(shingle.encode(), 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def hamming_distance(a, b):
    return ((a ^ b) % 2**64).bit_count()


def flip_bits(fingerprint, bits):
    return ((fingerprint ^ sum(1 << bit for bit in bits)) + 2**63) % 2**64 - 2**63


@pytest.fixture(scope="module")
def corpus():
    original = random_text("original", 1500)
    near_duplicates = [
        make_document(300 + n, f"{original} and {n} more") for n in range(5)
    ] + [make_document(299, original.upper())]
    rows = EDGE_CASE_DOCUMENTS + near_duplicates
    fingerprints = [reference_fingerprint(row["text"]) for row in rows]
    clusters = brute_force_components(
        range(len(rows)),
        lambda a, b: hamming_distance(fingerprints[a], fingerprints[b]) <= 3,
    )
    member_ids = [
        [rows[member]["doc_id"] for member in clusters[index]]
        for index in range(len(rows))
    ]
    return (
        rows,
        fingerprints,
        [min((i for i in ids if i is not None), default=None) for ids in member_ids],
        clusters,
    )


def test_fingerprints_and_clusters_match_brute_force(any_spark, corpus):
    rows, fingerprints, canonical_ids, _ = corpus
    actual = collect_tuples(
        cluster_by_simhash(with_clashing_columns(documents(any_spark, rows)))
    )
    assert sorted(((i, f % 2**64, c) for i, f, c in actual), key=repr) == sorted(
        zip((row["doc_id"] for row in rows), fingerprints, canonical_ids), key=repr
    )
    assert canonical_ids[-6:] == [299] * 6


def test_deduplication_keeps_one_row_per_cluster_and_preserves_columns(spark, corpus):
    rows, _, canonical_ids, clusters = corpus
    docs = with_clashing_columns(documents(spark, rows))
    deduplicated = drop_near_duplicates(docs).toArrow()
    assert deduplicated.column_names == docs.columns and not bag(deduplicated) - bag(
        docs
    )
    expected = [canonical_ids[min(cluster)] for cluster in set(clusters.values())]
    assert sorted(deduplicated["doc_id"].to_pylist(), key=repr) == sorted(
        expected, key=repr
    )


@pytest.mark.parametrize(
    "radius, max_cell", [(0, 1000), (1, 1000), (3, 1000), (3, 8), (4, 1000)]
)
def test_connected_components_match_brute_force_at_hamming_radius(
    spark, radius, max_cell
):
    rng = random.Random(radius)
    centres = [rng.getrandbits(64) for _ in range(40)]
    fingerprints = {
        flip_bits(centre, rng.sample(range(64), n))
        for centre in centres
        for n in (0, 1, 2, 3, 3, 4, 5)
    }
    fingerprints |= {
        flip_bits(centres[0], bits)
        for bits in ([61, 62, 63], [0, 1, 63], [55, 56, 57], [0, 1, 2, 3])
    }
    links = set(
        collect_tuples(
            link_similar_fingerprints(
                df_from_columns(spark, fingerprint=fingerprints), radius, max_cell
            )
        )
    )
    components = brute_force_components(
        fingerprints, lambda a, b: (a, b) in links or (b, a) in links
    )
    assert components == brute_force_components(
        fingerprints, lambda a, b: hamming_distance(a, b) <= radius
    )


def test_link_count_is_linear_in_dense_cluster_size(spark):
    links = link_similar_fingerprints(
        df_from_columns(spark, fingerprint=range(2048))
    ).distinct()
    assert set(collect_tuples(links)) == {(value, 0) for value in range(1, 2048)}
