"""Convert raw documents to token ids: language filtering, line and document deduplication, decontamination, BPE.

Run with ``spark-submit corpus_pipeline.py INPUT OUTPUT``, where the INPUT directory contains ``documents.parquet``
and ``benchmark.parquet``. Each stage's output is written to shared storage and read back, so losing an
executor only recomputes part of one stage. Every stage except the last preserves its input columns.

All stages process texts without truncation and return empty output for empty input. Deduplication keeps
the row with the smallest ``doc_id``, with null ids ordered last. Extra columns pass through regardless
of name, except that the last stage overwrites any that collide with its output columns.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterhouse import build_session
from meterhouse.llm.bpe import Tokenizer, encode_texts
from meterhouse.llm.decontamination import drop_contaminated
from meterhouse.llm.frames import pack_rows, stored_step, sanitize_text, unpack_rows
from meterhouse.llm.language_id import fit_language_dictionaries, identify_languages
from meterhouse.llm.line_dedup import deduplicate_lines
from meterhouse.llm.simhash import drop_near_duplicates
from meterhouse.snapshot import Snapshot


def keep_identified_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Fit language dictionaries on documents with a ``lang`` label and drop documents that clearly match none.

    Texts that are null or contain no letters are dropped. A null ``lang`` is allowed, unless no document is labelled.
    Documents tied between two languages are rejected. Duplicate rows are kept or dropped together.
    """
    identified = identify_languages(
        pack_rows(docs, F.col("text")), fit_language_dictionaries(docs)
    )
    return unpack_rows(identified.filter(~F.col("rejected")))


def remove_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate similar lines, keeping the first, update ``n_chars``, and drop documents with no lines left.

    Null and blank texts have no lines to remove and are kept. Rows with the same id and text are deduplicated.
    """
    # Temporarily prefix the other columns so the count columns added by deduplicate_lines cannot overwrite them.
    prefixed = docs.toDF(
        *(
            name if name in ("doc_id", "text") else f"input {name}"
            for name in docs.columns
        )
    )
    has_removed_lines = F.col("n_removed") > 0
    deduped = deduplicate_lines(prefixed).filter(
        ~has_removed_lines | (F.col("n_removed") < F.col("n_lines"))
    )
    if "n_chars" in docs.columns:
        input_length = F.col("input n_chars")
        deduped = deduped.withColumn(
            "input n_chars",
            F.when(has_removed_lines, F.length("text")).otherwise(input_length),
        )
    return deduped.drop("n_lines", "n_removed").toDF(*docs.columns)


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one document per cluster of near-duplicates, matched by SimHash fingerprint.

    Duplicate rows fall into the same cluster. All texts that are null or contain no words form a single cluster.
    """
    return drop_near_duplicates(docs, shingle_words=3, max_distance=3)


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain a benchmark item, either verbatim or re-parameterised.

    Null and empty texts are kept. Duplicate rows are kept or dropped together.
    """
    return drop_contaminated(docs, Snapshot(spark, sf_dir).read("benchmark"))


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace ``text`` with ``token_ids`` and ``n_tokens``, and flag whether the round trip is ``lossless``.

    Null and empty texts produce no token ids. Duplicate rows are encoded separately.
    """
    encoded = encode_texts(docs, Tokenizer.from_file(), round_trip=True)
    return encoded.withColumn(
        "lossless", F.col("decoded") == sanitize_text("text").cast("binary")
    ).drop("text", "decoded")


STAGES = [
    ("language_id", keep_identified_languages),
    ("line_dedup", remove_repeated_lines),
    ("simhash_near_dedup", remove_near_duplicates),
    ("benchmark_decontamination", remove_benchmark_leaks),
    ("byte_level_bpe", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on a snapshot's ``documents``. Each stage's files are deleted once the next is materialised."""

    @stored_step
    def run_stage(index: int) -> DataFrame:
        _, stage = STAGES[index]
        return stage(
            spark,
            (
                run_stage(index - 1)
                if index
                else Snapshot(spark, sf_dir).read("documents")
            ),
            sf_dir,
        )

    return run_stage(len(STAGES) - 1)


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__)
    parser.add_argument(
        "input", help="the folder with documents.parquet and benchmark.parquet"
    )
    parser.add_argument("output", help="a new folder for the tokenised documents")
    arguments = parser.parse_args()
    run(build_session(), arguments.input).write.parquet(arguments.output)
