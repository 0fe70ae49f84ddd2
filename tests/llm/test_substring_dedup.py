import hashlib
import random
import re
from collections import Counter

import numpy as np
import pytest

from meterhouse.llm import substring_dedup
from meterhouse.llm.queries import repeated_substrings
from meterhouse.llm.substring_dedup import refine_buckets, remove_repeated_substrings
from tests.llm.support import (
    assert_conflicting_columns_preserved,
    documents,
    make_random_text,
    with_conflicting_columns,
)


def brute_force_dedup(texts, min_bytes):
    """Map each text to its removed spans and remaining bytes after substring deduplication."""
    contents = [(text or "").encode() for text in texts]
    counts = Counter(
        content[i : i + min_bytes]
        for content in contents
        for i in range(len(content) - min_bytes + 1)
    )
    results = {}
    for text, content in zip(texts, contents):
        duplicate_mask = bytearray(len(content))
        for i in range(len(content) - min_bytes + 1):
            if counts[content[i : i + min_bytes]] > 1:
                duplicate_mask[i : i + min_bytes] = b"x" * min_bytes
        remaining = bytes(
            byte
            for byte, is_duplicate in zip(content, duplicate_mask)
            if not is_duplicate
        )
        results[text] = [
            match.span() for match in re.finditer(b"x+", duplicate_mask)
        ], remaining
    return results


def assert_matches_brute_force(docs, min_bytes):
    rows = remove_repeated_substrings(docs, min_bytes=min_bytes).collect()
    expected = brute_force_dedup([row.text for row in docs.collect()], min_bytes)
    assert len(rows) == docs.count()
    for row in rows:
        assert (list(map(tuple, row.removed_spans)), row.kept) == expected[row.text]
    return rows


@pytest.mark.parametrize("depth", [1, 5, 13, 40])
def test_bucket_pointers_order_suffixes_by_prefix(depth):
    content = bytes(random.Random(depth).choices(b"ab\xff", [20, 2, 1], k=3000))
    pointers = refine_buckets(
        np.frombuffer(content, np.uint8), np.arange(len(content), 0, -1), depth
    )
    ordered = sorted(
        (content[i : i + depth], pointers[i]) for i in range(len(content) - depth + 1)
    )
    for (prefix, pointer), (next_prefix, next_pointer) in zip(ordered, ordered[1:]):
        assert (
            pointer == next_pointer if prefix == next_prefix else pointer < next_pointer
        )


@pytest.mark.parametrize(("size", "bucket_bytes"), [(13, 1 << 20), (16, 1000)])
def test_matches_brute_force_on_repetitive_random_text(
    spark, monkeypatch, size, bucket_bytes
):
    monkeypatch.setattr(substring_dedup, "_BUCKET_BYTES", bucket_bytes)
    rng = random.Random(size)
    rows = [
        (doc_id, "".join(rng.choices("abé", [5, 5, 1], k=rng.randrange(300))))
        for doc_id in range(150)
    ]
    assert_matches_brute_force(documents(spark, rows), size)


def test_handles_edge_case_rows_and_min_length_boundary(spark):
    passage = make_random_text(1, 60)
    other_passage = make_random_text(2, 60)
    long_text = make_random_text(3, 25_000)
    rows = [
        (1, None),
        (2, ""),
        (3, "short"),
        (3, "short"),
        (4, make_random_text(4, 50)),
        (4, make_random_text(4, 50)),
    ]
    rows += [(None, f"1{passage[:200]}1"), (None, f"2{passage[:200]}2")]
    rows += [(5, f"3{other_passage[:199]}3"), (5, f"4{other_passage[:199]}4")]
    rows += [
        (6, "x" * 200),
        (7, "y" * 201),
        (8, "<" + "abc" * 68 + ">"),
        (9, "z" * 150_000),
    ]
    rows += [
        (10, long_text),
        (11, long_text[65_400:65_700]),
        (12, long_text[1000:1150]),
        (13, long_text[1150:1300]),
    ]
    assert_conflicting_columns_preserved(
        assert_matches_brute_force(
            with_conflicting_columns(documents(spark, rows)), 200
        )
    )


def test_handles_empty_input(spark):
    assert remove_repeated_substrings(documents(spark, [])).collect() == []


def test_query_matches_brute_force(spark, data_root):
    data_dir = str(data_root / "sf0.001")
    texts = dict(
        spark.read.parquet(f"{data_dir}/documents.parquet")
        .select("doc_id", "text")
        .collect()
    )
    results = brute_force_dedup(list(texts.values()), 200)
    expected = []
    for doc_id, text in sorted(texts.items()):
        (spans, remaining), size = results[text], len(text.encode())
        expected.append(
            (
                doc_id,
                size,
                size - len(remaining),
                len(spans),
                hashlib.sha256(remaining).hexdigest(),
            )
        )
    assert (
        sorted(map(tuple, repeated_substrings(spark, data_dir).collect())) == expected
    )
