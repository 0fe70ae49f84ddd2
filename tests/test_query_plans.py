"""Tests for the physical plan properties that the jobs rely on at scale."""

from unittest import mock

import pytest

from meterhouse import Period
from meterhouse.operators import joins
from meterhouse.plans import queries as plans
from meterhouse.quality import queries as quality
from meterhouse.sources.monthly_files import MonthlyFiles
from tests.support import get_executed_plan, raw_trips, trip, write_file


def count_shuffles(plan):
    return plan.count("+- Exchange ")


def test_monthly_files_with_same_schema_use_one_scan_and_no_shuffle(spark, tmp_path):
    for month in (1, 2, 3):
        write_file(tmp_path / f"2015-{month}.parquet", [trip()])
    files = MonthlyFiles(
        spark,
        f"{tmp_path}/{{year}}-{{month}}.parquet",
        [Period(2015, month) for month in (1, 2, 3)],
    )
    plan = get_executed_plan(files.read())
    assert plan.count("FileScan") == 1 and count_shuffles(plan) == 0


@pytest.mark.parametrize(
    "query", [quality.rejection_summary, quality.check_code_values]
)
def test_query_uses_one_scan_and_one_shuffle_with_partial_aggregation(
    spark, data_dir, query
):
    plan = get_executed_plan(query(spark, data_dir))
    assert (
        plan.count("FileScan") == 1 and count_shuffles(plan) == 1 and "partial_" in plan
    )


def test_lookups_are_broadcast_only_within_size_threshold(spark, data_dir):
    def has_broadcast_hint():
        keyed_df = plans.lookup_dimension_keys(spark, data_dir)
        return "ResolvedHint" in keyed_df._jdf.queryExecution().analyzed().toString()

    assert has_broadcast_hint()
    with mock.patch.object(joins, "MAX_BROADCAST_BYTES", 10):
        assert not has_broadcast_hint()
