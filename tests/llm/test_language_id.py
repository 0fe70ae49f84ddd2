import pytest
from pyspark.sql import functions as F

from meterhouse.errors import ConfigurationError
from meterhouse.llm.language_id import (
    LanguageDictionaries,
    fit_language_dictionaries,
    identify_languages,
)
from meterhouse.llm.queries import document_languages
from tests.llm.support import (
    assert_conflicting_columns_preserved,
    documents,
    plan_of,
    make_random_text,
    with_conflicting_columns,
)

LABELLED_TEXT_SCHEMA = "lang string, text string"


def test_predicts_language_of_held_out_documents(spark, training_dir):
    labels_df = spark.read.parquet(f"{training_dir}/documents.parquet").select(
        "doc_id", "lang"
    )
    rows = (
        document_languages(spark, training_dir)
        .filter("held_out")
        .join(labels_df, "doc_id")
        .collect()
    )
    assert sum(row.lang_pred == row.lang for row in rows) >= 0.97 * len(rows) > 100
    assert sum(row.rejected for row in rows) <= 0.02 * len(rows)
    assert all(0 <= row.score <= 1 for row in rows)


def test_handles_edge_case_rows(spark):
    aa_text = make_random_text("one", 200)
    bb_text = make_random_text("two", 200)
    labelled_rows = [
        ("aa", aa_text),
        ("aa", aa_text),
        ("bb", bb_text),
        (None, aa_text),
        ("cc", None),
        ("dd", "12"),
    ]
    dictionaries = fit_language_dictionaries(
        spark.createDataFrame(labelled_rows, LABELLED_TEXT_SCHEMA)
    )
    assert sorted(dictionaries.samples) == ["aa", "bb"]

    mostly_bb_text = " ".join([aa_text] * 20 + [bb_text] * 1000)
    texts = [
        None,
        "",
        "12 + 3 = ?",
        aa_text[:60].upper(),
        aa_text[:60].upper(),
        mostly_bb_text,
        make_random_text(3, 300, "абвгдежзик"),
    ]
    docs_df = with_conflicting_columns(
        documents(spark, [(None, text) for text in texts])
    ).withColumn("score", F.lit("old"))
    predictions_df = identify_languages(docs_df, dictionaries)
    rows = predictions_df.collect()

    assert [row.lang_pred for row in rows[:6]] == [
        "und",
        "und",
        "und",
        "aa",
        "aa",
        "bb",
    ]
    assert [row.rejected for row in rows] == [
        True,
        True,
        True,
        False,
        False,
        False,
        True,
    ]
    assert rows[0].score == 0.0
    assert_conflicting_columns_preserved(rows)
    assert "Exchange" not in plan_of(predictions_df)


def test_handles_ties_and_single_language_or_empty_models(spark):
    assert LanguageDictionaries({"b": b" same words ", "a": b" same words "}).classify(
        "same words"
    ) == ("a", 0.0)
    assert LanguageDictionaries({"a": b" x "}).classify("anything") == ("a", 1.0)
    empty_model = fit_language_dictionaries(
        spark.createDataFrame([], LABELLED_TEXT_SCHEMA)
    )
    assert empty_model.classify("anything") == ("und", 0.0)
    assert identify_languages(documents(spark, []), empty_model).collect() == []


def test_enforces_dictionary_size_and_language_limits(spark):
    labelled_df = spark.createDataFrame(
        [(f"l{seed % 3}", make_random_text(seed, 100)) for seed in range(30)],
        LABELLED_TEXT_SCHEMA,
    )
    samples = fit_language_dictionaries(labelled_df, dictionary_bytes=999).samples
    assert list(map(len, samples.values())) == [999] * 3
    with pytest.raises(ConfigurationError):
        fit_language_dictionaries(labelled_df, max_languages=2)
