import random
from itertools import combinations
from unittest import mock

import pytest
from pyspark.sql import functions as F

from meterhouse.errors import ConfigurationError
from meterhouse.llm import frames, line_dedup
from meterhouse.llm.line_dedup import LineSimilarity, deduplicate_lines
from meterhouse.operators import joins
from tests.llm.support import (
    assert_conflicting_columns_preserved,
    documents,
    plan_of,
    make_random_text,
    reference_connected_components,
    with_conflicting_columns,
)


def similar_pairs(lines):
    normalized = (line.strip().lower() for line in lines)
    shingles = [
        {line[i : i + 8] for i in range(max(len(line) - 7, 1))} for line in normalized
    ]
    pairs = combinations(range(len(shingles)), 2)
    return {
        (a, b)
        for a, b in pairs
        if len(shingles[a] & shingles[b]) / len(shingles[a] | shingles[b]) >= 0.8
    }


def make_near_duplicate_lines(seed, count):
    """Generate lines by replacing one word of an earlier line, giving similarities above and below the threshold."""
    rng = random.Random(seed)
    variants = [make_random_text(seed, 20, "abcdeé漢🙂").split()]
    while len(variants) < count:
        words = list(rng.choice(variants))
        words[rng.randrange(len(words))] = make_random_text(rng.random(), 1)
        variants.append(words)
    return list(map(" ".join, variants))


def test_keeps_first_line_of_each_connected_component(spark):
    lines = [
        line for seed in range(6) for line in make_near_duplicate_lines(seed, 40)
    ] + [make_random_text(seed, 9) for seed in range(50)]
    lines += [f" {line.upper()}\r" for line in lines[::29]]
    random.Random(0).shuffle(lines)
    roots = reference_connected_components(range(len(lines)), similar_pairs(lines))
    doc_line_ids = [range(start, start + 5) for start in range(0, len(lines), 5)]
    docs = documents(
        spark,
        [
            (doc_id, "\n".join(lines[i] for i in ids))
            for doc_id, ids in enumerate(doc_line_ids)
        ],
    )

    actual = deduplicate_lines(docs).orderBy("doc_id").collect()

    expected = [[lines[i] for i in ids if roots[i] == i] for ids in doc_line_ids]
    assert [row[1:] for row in actual] == [
        ("\n".join(doc_lines), 5, 5 - len(doc_lines)) for doc_lines in expected
    ]
    assert 56 < len(set(roots.values())) < 250


def test_prefix_filter_keeps_all_similar_pairs_and_prunes_template_matches(spark):
    template = make_random_text("template", 12)
    lines = make_near_duplicate_lines(9, 120) + [
        f"{template} {make_random_text(seed, 4)}" for seed in range(300)
    ]
    roots = reference_connected_components(
        range(len(lines)),
        [pair for pair in similar_pairs(lines) if pair[0] in (0, 120)],
    )
    pairs = spark.createDataFrame(
        [(i, 0 if i < 120 else 120) for i in roots], "line_id long, pivot long"
    )
    texts = spark.createDataFrame(list(enumerate(lines)), "line_id long, line string")
    compared = line_dedup._compare_with_pivots(pairs, texts, LineSimilarity())
    compared = compared.join(
        spark.createDataFrame(list(roots.items()), "line_id long, root long"), "line_id"
    )

    candidates = line_dedup._find_cross_component_pairs(compared, 0.8)

    verified = set(
        map(tuple, line_dedup._filter_by_jaccard(candidates, compared, 0.8).collect())
    )
    assert (
        verified
        == {(a, b) for a, b in similar_pairs(lines) if roots[a] != roots[b]}
        != set()
    )
    assert candidates.where("pivot = 120").count() < 300


@pytest.mark.parametrize("shingles", [9, 45, 153, 450])
def test_pairs_at_threshold_share_lsh_bucket_with_high_probability(spark, shingles):
    texts = [
        make_random_text(seed, 120)[: shingles * 10 // 9 + 7] for seed in range(500)
    ]
    overlapping_lines = [
        line for text in texts for line in (text[: shingles + 7], text[-shingles - 7 :])
    ]
    lines = spark.createDataFrame(
        list(enumerate(overlapping_lines)), "line_id long, line string"
    )
    bands = line_dedup._band_hashes(lines, LineSimilarity())
    collisions = (
        bands.groupBy("bucket")
        .agg(F.collect_set("line_id").alias("lines"))
        .where("size(lines) > 1")
        .collect()
    )
    assert len({min(row.lines) for row in collisions}) >= 490
    assert all(min(row.lines) // 2 == max(row.lines) // 2 for row in collisions)


def test_handles_edge_case_rows(spark):
    long_text = make_random_text(1, 30_000)
    rows = [
        (1, None),
        (2, ""),
        (3, "hi\n\n \nhi\nho\n"),
        (3, "hi\n\n \nhi\nho\n"),
        (None, "ho\nnew"),
        (4, "HI"),
    ]
    rows += [(5, long_text), (6, f"{long_text} and more\nown")]
    docs = with_conflicting_columns(documents(spark, rows)).withColumn(
        "n_removed", F.lit("old")
    )

    actual = deduplicate_lines(docs).orderBy("doc_id").collect()

    assert [(row.doc_id, row.text, row.n_lines, row.n_removed) for row in actual] == [
        (None, "new", 2, 1),
        (1, None, 0, 0),
        (2, "", 0, 0),
        (3, "hi\n\n \nho\n", 3, 1),
        (4, "", 1, 1),
        (5, long_text, 1, 0),
        (6, "own", 2, 1),
    ]
    assert_conflicting_columns_preserved(actual)


def test_handles_empty_input_and_uses_no_python_udfs(spark):
    with mock.patch.object(
        frames, "materialize", wraps=frames.materialize
    ) as materialize_spy:
        result = deduplicate_lines(documents(spark, []))
    plans = "".join(
        map(
            plan_of,
            [result, *(call.args[0] for call in materialize_spy.call_args_list)],
        )
    )
    assert result.collect() == [] and "HashAggregate" in plans
    assert not any(name in plans for name in ("EvalPython", "InArrow", "InPandas"))


def test_only_retained_line_ids_remain_on_disk_when_broadcast_is_disabled(
    spark, monkeypatch, stored_results
):
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", -1)
    lines = make_near_duplicate_lines(3, 30)
    roots = reference_connected_components(range(len(lines)), similar_pairs(lines))
    docs = frames.store(documents(spark, enumerate(lines)))
    stored_before = stored_results()

    result = deduplicate_lines(docs)

    assert (
        stored_before < stored_results() and len(stored_results() - stored_before) == 1
    )
    assert {row.doc_id for row in result.collect() if row.text} == set(roots.values())


def test_default_bands_have_high_recall_and_zero_threshold_is_rejected():
    assert LineSimilarity().recall(0.8) > 0.99
    with pytest.raises(ConfigurationError):
        LineSimilarity(threshold=0)
