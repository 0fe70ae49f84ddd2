import random
import re
from itertools import combinations

import pytest
import xxhash

from meterhouse.llm.queries import near_duplicate_groups
from meterhouse.llm.simhash import (
    find_hamming_pairs,
    drop_near_duplicates,
    fingerprint,
    group_near_duplicates,
)
from tests.llm.support import (
    assert_conflicting_columns_preserved,
    documents,
    make_random_text,
    reference_connected_components,
    with_conflicting_columns,
)


def reference_simhash(text):
    words = re.findall(
        r"[^\x20\x09-\x0D]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )
    shingles = (
        [" ".join(words[i : i + 3]) for i in range(max(len(words) - 2, 1))]
        if words
        else []
    )
    hashes = [
        xxhash.xxh64(shingle.encode(), seed=42).intdigest() for shingle in shingles
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def pairs_within_hamming_distance(fingerprints, max_distance):
    return {
        (a, b)
        for a, b in combinations(sorted(fingerprints), 2)
        if ((a ^ b) % 2**64).bit_count() <= max_distance
    }


def test_fingerprint_matches_reference_simhash():
    for text in [
        "",
        " \n",
        "One",
        "ÉA\xa0b\x1cc\x0bD",
        "tied votes of two",
        "a b c " * 25_000,
        make_random_text(1, 500),
    ]:
        assert fingerprint(text, 3) % 2**64 == reference_simhash(text)


@pytest.mark.parametrize(
    ("distance", "bucket_rows"), [(3, 256), (3, 60), (1, 8), (0, 8)]
)
def test_finds_all_hamming_pairs_in_skewed_buckets(spark, distance, bucket_rows):
    rng = random.Random(distance)
    base_hash = rng.getrandbits(64)
    bits = [*rng.sample(range(63), 20), 63]
    unsigned = {
        base_hash ^ sum(1 << bit for bit in rng.sample(bits, rng.randint(0, 4)))
        for _ in range(400)
    }
    signed = [
        value - (value >> 63 << 64)
        for value in unsigned | {rng.getrandbits(64) for _ in range(100)}
    ]

    pairs_df = find_hamming_pairs(
        spark.createDataFrame(list(zip(signed)), "fingerprint long"),
        distance,
        bucket_rows,
    )
    assert set(
        map(tuple, pairs_df.distinct().collect())
    ) == pairs_within_hamming_distance(signed, distance)


def test_query_matches_brute_force(spark, training_dir):
    texts = (
        spark.read.parquet(f"{training_dir}/documents.parquet")
        .select("doc_id", "text")
        .collect()
    )
    fingerprints = {doc_id: reference_simhash(text) for doc_id, text in texts}
    edges = [
        (a, b)
        for a, b in combinations(fingerprints, 2)
        if (fingerprints[a] ^ fingerprints[b]).bit_count() <= 3
    ]
    roots = reference_connected_components(fingerprints, edges)

    actual = sorted(map(tuple, near_duplicate_groups(spark, training_dir).collect()))
    assert actual == sorted(
        (doc_id, f"{value:016x}", roots[doc_id])
        for doc_id, value in fingerprints.items()
    )


def test_handles_edge_case_rows(spark):
    long_text = make_random_text(1, 200_000)
    other_text = make_random_text(2, 40)
    rows = [
        (7, None),
        (5, ""),
        (3, long_text),
        (3, long_text),
        (4, long_text + " more"),
        (None, long_text),
        (None, other_text),
        (3, "third"),
    ]
    docs = with_conflicting_columns(documents(spark, rows))

    groups = [
        (row.doc_id, row.component_id) for row in group_near_duplicates(docs).collect()
    ]
    assert sorted(groups, key=str) == [
        (3, 3),
        (3, 3),
        (3, 3),
        (4, 3),
        (5, 5),
        (7, 5),
        (None, 3),
        (None, None),
    ]
    deduped = drop_near_duplicates(docs).collect()
    assert len(deduped) == 4 and {row[:2] for row in deduped} == {
        (5, ""),
        (3, long_text),
        (None, other_text),
        (3, "third"),
    }
    assert_conflicting_columns_preserved(deduped)


def test_handles_empty_input(spark):
    assert group_near_duplicates(documents(spark, [])).collect() == []
