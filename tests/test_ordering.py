import math
import random
from collections import Counter
from fractions import Fraction

import pytest
from pyspark.sql import functions as F

from meterhouse.operators.imputation import impute_median
from meterhouse.operators.quantiles import MEDIAN, exact_quantiles
from meterhouse.operators.sampling import stratified_sample
from meterhouse.summaries import create_small_df
from tests.support import INF, NAN, column, rows


def partition_sizes(df):
    return Counter(
        column(df.select(F.spark_partition_id().alias("task")), "task")
    ).values()


def test_exact_quantiles_match_sorted_reference_for_tightly_clustered_values(spark):
    rng = random.Random(2)
    groups = {
        "spread": [rng.uniform(-1e6, 1e6) for _ in range(501)],
        "neighbouring doubles": [1 + rng.randrange(300) * 2**-52 for _ in range(400)]
        + [1.00001],
        "around zero": [rng.uniform(-1e-9, 1e-9) for _ in range(300)]
        + [0.0, -0.0, 5e-324],
        "infinite": [-INF, INF, INF, 1.7e308],
        None: [4.0],
    }
    quantiles = {"least": Fraction(0), "median": MEDIAN, "p99": Fraction(99, 100)}
    data = [
        (name, value)
        for name, values in groups.items()
        for value in [*values, None, NAN]
    ] + [("empty", None)]

    result_df = exact_quantiles(
        create_small_df(spark, data, "name string, value double"),
        ["name"],
        "value",
        quantiles,
    )
    assert set(rows(result_df)) == {
        (
            name,
            len(values),
            *[
                sorted(values)[math.floor(len(values) * quantile)]
                for quantile in quantiles.values()
            ],
        )
        for name, values in groups.items()
    }


def test_exact_quantiles_treat_weights_as_frequencies(spark):
    counts_df = create_small_df(
        spark,
        [("a", 1.0, 2**40), ("a", 2.0, 1), ("a", 3.0, 2**40)],
        "g string, v double, n bigint",
    )
    assert rows(
        exact_quantiles(counts_df, ["g"], "v", {"median": MEDIAN}, weight="n")
    ) == [("a", 2**41 + 1, 2.0)]


def test_impute_median_uses_upper_median_and_leaves_all_missing_column_null(spark):
    data = [
        (1.0, 1, None),
        (2.0, 0, NAN),
        (3.0, None, None),
        (4.0, 0, None),
        (NAN, None, None),
    ]
    df = create_small_df(spark, data, "a double, b bigint, c double")
    imputed_df = impute_median(df, df.columns, counter="filled")
    assert imputed_df.dtypes[:3] == df.dtypes
    assert rows(imputed_df) == [
        (1, 1, None, 0),
        (2, 0, None, 0),
        (3, 0, None, 1),
        (3, 0, None, 2),
        (4, 0, None, 0),
    ]


@pytest.fixture(scope="module")
def population(spark):
    stratum_sizes = {"large": 5000, "even": 700, "just over": 101, None: 1}
    data = [(name, i) for name, size in stratum_sizes.items() for i in range(size)]
    return create_small_df(spark, data, "name string, number int")


@pytest.fixture(scope="module")
def sample(population):
    return rows(stratified_sample(population, ["name"], 0.01, 3))


def test_each_stratum_has_exact_sample_size_and_weight(sample):
    assert len(set(sample)) == len(sample)
    assert Counter((name, weight) for name, _, weight in sample) == {
        ("large", 100): 50,
        ("even", 100): 7,
        ("just over", 50.5): 2,
        (None, 1): 1,
    }


def test_sample_is_independent_of_partitioning_and_oversampling_margin(
    population, sample
):
    resampled_df = stratified_sample(
        population.repartition(5), ["name"], 0.01, 3, margin=0
    )
    assert rows(resampled_df) == sample


def test_different_seed_samples_different_rows(population, sample):
    other_sample = rows(stratified_sample(population, ["name"], 0.01, 4))
    assert len(set(other_sample) & set(sample)) < 10


def test_duplicate_rows_are_sampled_individually(spark):
    df = spark.range(30_000).selectExpr(
        "'all' AS name", "if(id % 3 = 0, -1, id) AS number"
    )
    sampled_values = column(stratified_sample(df, ["name"], 0.01, 3), "number")
    assert len(sampled_values) == 300 and 70 < sampled_values.count(-1) < 130
