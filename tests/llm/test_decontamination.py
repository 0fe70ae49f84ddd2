"""Tests for benchmark decontamination. The questions defined here are synthetic."""

from pyspark.sql import functions as F

from meterhouse.llm import templates
from meterhouse.llm.decontamination import drop_contaminated, find_contamination
from meterhouse.llm.queries import benchmark_leaks
from tests.llm.support import (
    assert_conflicting_columns_preserved,
    documents,
    make_random_text,
    with_conflicting_columns,
)

QUESTION_TEMPLATE = (
    "{0} walks {3} {5} to the market and {1} walks {4} {5} to the school. "
    "How many more {5} than {1} does {2} walk before they both return home?"
)
ORIGINAL_QUESTION = QUESTION_TEMPLATE.format("Alice", "Bob", "Alice", 12, 5, "km")
ITEMS_SCHEMA = "item_id long, text string"


def test_numbers_names_and_units_become_typed_placeholders():
    literal, template = templates.read(
        ["Mary Ann walks 2.5km", "", "Bo walks twenty-five miles!", "The 漢字 m"]
    )
    assert literal.bounds.tolist() == [
        0,
        5,
        5,
        10,
        14,
    ] and template.bounds.tolist() == [0, 4, 4, 8, 12]
    walks_symbol = literal.symbols[2]
    assert (
        template.symbols[:8].tolist()
        == [templates.NAME, walks_symbol, templates.NUMBER, templates.UNIT] * 2
    )
    assert template.symbols[8:].tolist() == literal.symbols[10:].tolist()


def test_template_is_independent_of_preceding_text():
    for first, second in [("about 5", "m is a letter"), ("ask Mary", "Ann is here")]:
        batched = templates.read([first, second])[1]
        standalone = templates.read([second])[1]
        assert (
            batched.symbols[batched.bounds[1] :].tolist() == standalone.symbols.tolist()
        )


def test_detects_quoted_and_reparameterised_items(spark):
    passage = make_random_text("passage", 80)
    short_item = "name the largest living reptile"
    expected_leaks = {
        ORIGINAL_QUESTION: (1, False),
        ORIGINAL_QUESTION.upper().replace(" ", " | "): (1, False),
        QUESTION_TEMPLATE.format(
            "Mary Ann", "Émile", "Mary Ann", "3,500", "seven", "miles"
        ): (1, True),
        " ".join(passage.split()[30:43]): (2, False),
        short_item.title(): (3, False),
    }
    clean_texts = [
        QUESTION_TEMPLATE.replace("{5} than {1}", "feet than Zoe").format(
            "Ann", "Ben", "Cy", 1, 2, "miles"
        ),
        " ".join(passage.split()[30:42]),
        "name the largest living mammal",
        "Ann 7 km Ben 8 km Cy 9 km Di 4 km",
    ]
    items = [
        (1, ORIGINAL_QUESTION),
        (2, passage),
        (3, short_item),
        (4, "Ed 1 m Flo 2 m Gus 3 m Hal 5 m"),
    ]
    texts = [*expected_leaks, *clean_texts]
    docs_df = documents(
        spark,
        [
            (
                doc_id,
                f"{make_random_text(doc_id, 30)}. {text} {make_random_text(-doc_id, 30)}",
            )
            for doc_id, text in enumerate(texts)
        ],
    )

    rows = (
        find_contamination(docs_df, spark.createDataFrame(items, ITEMS_SCHEMA))
        .orderBy("doc_id")
        .collect()
    )

    assert [[leak[:2] for leak in row.leaks] for row in rows] == [
        [leak] for leak in expected_leaks.values()
    ] + [[]] * len(clean_texts)
    assert [row.contaminated for row in rows] == [
        text in expected_leaks for text in texts
    ]
    assert [row.leaks[0].coverage for row in rows[2:4]] == [1.0, 13 / 80]


def test_handles_edge_case_rows(spark):
    items_df = spark.createDataFrame(
        [
            (5, ORIGINAL_QUESTION),
            (4, ORIGINAL_QUESTION),
            (None, make_random_text(9, 20)),
            (6, None),
            (7, "the"),
        ],
        ITEMS_SCHEMA,
    )
    words = make_random_text(9, 20).split()
    clean_rows = [
        (1, None),
        (2, ""),
        (3, "the"),
        (3, "the"),
        (4, " ".join(words[:7])),
        (5, " ".join(words[7:14])),
    ]
    contaminated_rows = [
        (3, ORIGINAL_QUESTION),
        (3, ORIGINAL_QUESTION),
        (None, make_random_text(9, 20)),
        (6, f"{make_random_text(1, 200_000)} {ORIGINAL_QUESTION}"),
    ]
    docs_df = with_conflicting_columns(
        documents(spark, clean_rows + contaminated_rows)
    ).withColumn("leaks", F.lit("old"))

    item_ids_by_doc = {
        row[:2]: [leak.item_id for leak in row.leaks]
        for row in find_contamination(docs_df, items_df).collect()
    }
    assert item_ids_by_doc == dict.fromkeys(clean_rows, []) | dict(
        zip(contaminated_rows, [[4], [4], [None], [4]])
    )
    decontaminated_rows = drop_contaminated(docs_df, items_df).collect()
    assert sorted(row[:2] for row in decontaminated_rows) == clean_rows and {
        row.leaks for row in decontaminated_rows
    } == {"old"}
    assert_conflicting_columns_preserved(decontaminated_rows)


def test_handles_empty_inputs(spark):
    assert (
        drop_contaminated(
            documents(spark, [(1, ORIGINAL_QUESTION)]),
            spark.createDataFrame([], ITEMS_SCHEMA),
        ).count()
        == 1
    )
    assert (
        find_contamination(
            documents(spark, []),
            spark.createDataFrame([(1, ORIGINAL_QUESTION)], ITEMS_SCHEMA),
        ).collect()
        == []
    )


def test_query_finds_all_verbatim_items_without_false_positives(spark, training_dir):
    texts = dict(
        spark.read.parquet(f"{training_dir}/documents.parquet")
        .select("doc_id", "text")
        .collect()
    )
    items = dict(spark.read.parquet(f"{training_dir}/benchmark.parquet").collect())

    def extract_ngrams(text):
        words = "".join(
            char if char.isalnum() else " " for char in text.lower()
        ).split()
        return set(zip(*(words[start:] for start in range(8))))

    rows = benchmark_leaks(spark, training_dir).collect()
    assert len(rows) == len(texts) and any(row.contaminated for row in rows)
    for row in rows:
        assert {
            item_id for item_id, item in items.items() if item in texts[row.doc_id]
        } <= set(row.item_ids)
        assert all(
            extract_ngrams(items[item_id]) & extract_ngrams(texts[row.doc_id])
            for item_id in row.item_ids
        )
