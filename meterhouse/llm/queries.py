"""Queries that run each corpus operator on a full snapshot table, replacing large outputs with digests."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from meterhouse.llm.bpe import Tokenizer, encode_texts
from meterhouse.llm.decontamination import find_contamination
from meterhouse.llm.language_id import fit_language_dictionaries, identify_languages
from meterhouse.llm.language_model import fit_language_model, score_texts
from meterhouse.llm.line_dedup import deduplicate_lines
from meterhouse.llm.pii import (
    find_personal_data,
    fit_personal_data_model,
    surrogate_examples,
)
from meterhouse.llm.pii.rules import RULE_KINDS
from meterhouse.llm.simhash import group_near_duplicates
from meterhouse.llm.substring_dedup import remove_repeated_substrings
from meterhouse.llm.vector_search import exact_top_k
from meterhouse.snapshot import Snapshot


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's rule matches as counts by kind and a digest, and all spans as ``kind:start:end``."""

    def format_spans(spans: Column) -> Column:
        return F.array_join(
            F.transform(
                spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    def count_rule_spans(kind: str) -> Column:
        return (
            F.size(F.filter(rule_spans, lambda span: span.kind == kind))
            .cast("long")
            .alias(f"n_{kind}")
        )

    rule_spans = F.filter("spans", lambda span: span.by_rule)
    model = fit_personal_data_model(surrogate_examples(spark))
    return find_personal_data(_read_documents(spark, data_dir), model).select(
        "doc_id",
        *map(count_rule_spans, RULE_KINDS),
        F.sha2(format_spans(rule_spans), 256).alias("base_sha256"),
        format_spans(F.col("spans")).alias("spans"),
        F.sha2("redacted", 256).alias("redacted_sha256"),
    )


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every fiftieth embedding's top five neighbours by inner product, after quantising to steps of 1/256."""
    embedding = F.col("embedding").cast("array<double>")
    quantised = F.transform(
        embedding,
        lambda value: F.when(F.abs(value) < float("inf"), F.floor(256 * value)),
    )
    vectors = (
        Snapshot(spark, data_dir)
        .read("embeddings")
        .select("vec_id", quantised.alias("embedding"))
    )
    return exact_top_k(vectors, vectors.filter(F.col("vec_id") % 50 == 0), 5)


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document without the lines that are exact or near duplicates of an earlier line in the corpus."""
    return deduplicate_lines(_read_documents(spark, data_dir))


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's contamination flag, matching benchmark items and maximum item coverage."""
    contamination = find_contamination(
        _read_documents(spark, data_dir), Snapshot(spark, data_dir).read("benchmark")
    )
    return contamination.select(
        "doc_id",
        "contaminated",
        F.col("leaks.item_id").alias("item_ids"),
        F.coalesce(F.array_max("leaks.coverage"), F.lit(0.0)).alias("coverage"),
        F.exists("leaks", lambda leak: leak.reparameterised).alias("reparameterised"),
    )


def token_round_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's BPE token count, with digests of the token ids and the decoded bytes."""
    encoded = encode_texts(
        _read_documents(spark, data_dir),
        Tokenizer.from_file(),
        packed=True,
        round_trip=True,
    )
    return encoded.select(
        "doc_id",
        "n_tokens",
        F.sha2("token_ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def repeated_substrings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's count of bytes covered by repeated 200-byte substrings, and a digest of the rest."""
    num_bytes = F.coalesce(F.octet_length("text"), F.lit(0)).cast("long")
    return remove_repeated_substrings(_read_documents(spark, data_dir)).select(
        "doc_id",
        num_bytes.alias("n_bytes"),
        (num_bytes - F.length("kept")).alias("n_removed"),
        F.size("removed_spans").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's log10 probability under a language model trained on six of seven folds."""
    docs = _read_documents(spark, data_dir)
    held_out = _in_fold(2, 7)
    model = fit_language_model(docs.filter(~held_out))
    return score_texts(docs, model).select(
        "doc_id",
        held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        F.lit(model.tokens).cast("long").alias("train_tokens"),
        "base_score",
        "score",
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language using dictionaries fitted on four of five folds."""
    docs = Snapshot(spark, data_dir).read("documents")
    held_out = _in_fold(0, 5)
    predictions = identify_languages(
        docs.select("doc_id", "text"), fit_language_dictionaries(docs.filter(~held_out))
    )
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score", "rejected"
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hexadecimal SimHash fingerprint and the smallest id in its connected component."""
    hex_fingerprint = F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    return group_near_duplicates(_read_documents(spark, data_dir)).withColumn(
        "fingerprint", hex_fingerprint
    )


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return Snapshot(spark, data_dir).read("documents").select("doc_id", "text")


def _in_fold(fold: int, num_folds: int) -> Column:
    """Return whether the CRC-32 of ``doc_id`` modulo ``num_folds`` equals ``fold``. A null id is in no fold."""
    return (F.crc32(F.col("doc_id").cast("string")) % num_folds).eqNullSafe(fold)
