import random

import pytest
from pyspark.sql import functions as F

from corpus_pipeline import STAGES, run
from meterhouse.llm.frames import store
from tests.llm.support import (
    assert_conflicting_columns_preserved,
    make_random_text,
    with_conflicting_columns,
)

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
# Vocabularies for two synthetic languages.
WORDS = {language: make_random_text(language, 200).split() for language in ("aa", "nn")}


def text(seed, num_words=40, language="aa"):
    return " ".join(random.Random(str(seed)).choices(WORDS[language], k=num_words))


BENCHMARK_ITEM = text("item", 20)


@pytest.fixture
def folder(spark, tmp_path):
    spark.createDataFrame(
        [(1, BENCHMARK_ITEM)], "item_id long, text string"
    ).write.parquet(str(tmp_path / "benchmark.parquet"))
    return str(tmp_path)


def test_each_stage_transforms_previous_stage_output(spark, folder):
    footer = text("footer", 10)
    long_text = text("long", 20_000)
    rewrapped_text = "\n".join(
        " ".join(long_text.split()[start : start + 2000])
        for start in range(0, 20_000, 2000)
    )
    texts = {
        1: f"{text(1)}\n{footer}",
        2: f"{text(2)}\n{footer}",
        3: f"{text(1)}\n{footer}",
        4: long_text,
        5: rewrapped_text,
        6: f"{text(6)} {BENCHMARK_ITEM}",
        7: None,
        8: "",
        9: "12345",
    }
    rows = [
        (doc_id, doc_text, "aa", None, doc_text and len(doc_text) or None)
        for doc_id, doc_text in texts.items()
    ]
    rows += [
        rows[0],
        (None, text(10, language="nn"), "nn", "web", None),
        (11, text(1)[:100], None, "web", 100),
    ]
    docs_df = with_conflicting_columns(spark.createDataFrame(rows, DOCUMENTS_SCHEMA))
    docs_df = docs_df.withColumns(
        dict.fromkeys(["score", "rejected", "n_removed", "contaminated"], F.lit("mine"))
    )

    expected_ids_by_stage = [
        [1, 1, 2, 3, 4, 5, 6, 11],
        [1, 2, 4, 5, 6, 11],
        [1, 2, 4, 6, 11],
        [1, 2, 4, 11],
    ]
    input_dtypes = docs_df.dtypes
    for (_, stage), expected_ids in zip(STAGES, expected_ids_by_stage):
        docs_df = store(stage(spark, docs_df, folder))
        assert docs_df.dtypes == input_dtypes
        assert [
            row.doc_id for row in docs_df.orderBy(F.asc_nulls_last("doc_id")).collect()
        ] == [*expected_ids, None]
    assert docs_df.filter("doc_id = 2").select(
        "text", "n_chars", "n_removed"
    ).first() == (text(2), len(text(2)), "mine")

    encoded_rows = STAGES[-1][1](spark, docs_df, folder).collect()
    assert len(encoded_rows) == 5 and all(
        row.lossless and row.n_tokens == len(row.token_ids) > 0 for row in encoded_rows
    )
    assert_conflicting_columns_preserved(encoded_rows)


def test_only_final_stage_output_remains_on_disk(spark, folder, stored_results):
    rows = [(doc_id, text(doc_id % 3), "aa", "web", None) for doc_id in range(5)]
    spark.createDataFrame(rows, DOCUMENTS_SCHEMA).write.parquet(
        f"{folder}/documents.parquet"
    )

    result_df = run(spark, folder)

    assert len(stored_results()) == 1
    assert sorted(row.doc_id for row in result_df.collect()) == [0, 1, 2]
    assert spark.read.parquet(f"{folder}/documents.parquet").count() == 5


def test_handles_empty_corpus(spark, folder):
    spark.createDataFrame([], DOCUMENTS_SCHEMA).write.parquet(
        f"{folder}/documents.parquet"
    )
    assert run(spark, folder).collect() == []
