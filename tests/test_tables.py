from contextlib import suppress
from itertools import count
from pathlib import Path
from unittest import mock

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StringType

from meterhouse.errors import ConfigurationError, LayoutError, MissingTableError
from meterhouse.schemas import build_schema
from meterhouse.scratch import materialize, shared_folder
from meterhouse.sources.tables import Table, scan_parquet
from meterhouse.summaries import create_small_df
from tests.support import Stopped, list_parquet_files, rows, stop_before_rename

NOTES_SCHEMA = build_schema(note=StringType(), month=IntegerType())
OLD = [("old", 1), ("old", 2)]
NEW_ROWS = [("new", 2), ("new", 3)]

EXPECTED_ROWS_BY_MODE = {
    "append": NEW_ROWS + OLD,
    "replace": NEW_ROWS,
    "replace_partitions": NEW_ROWS + [("old", 1)],
}


def create_stored_table(spark, path):
    table = Table(spark, str(path), NOTES_SCHEMA, ["month"])
    table.append(create_small_df(spark, OLD, NOTES_SCHEMA))
    return table


@pytest.mark.parametrize("load", EXPECTED_ROWS_BY_MODE)
def test_load_is_atomic_and_idempotent_when_interrupted_at_any_rename(
    spark, tmp_path, load
):
    new_df = create_small_df(spark, NEW_ROWS, NOTES_SCHEMA)
    for rename_index in count():
        table = create_stored_table(spark, tmp_path / f"notes{rename_index}")
        finished = False
        with stop_before_rename(rename_index), suppress(Stopped):
            getattr(table, load)(new_df, load_id="second")
            finished = True
        assert rows(table.read()) == (
            OLD if rename_index == 0 else EXPECTED_ROWS_BY_MODE[load]
        )

        getattr(table, load)(new_df, load_id="second")
        assert rows(spark.read.parquet(table.path)) == EXPECTED_ROWS_BY_MODE[load]
        if finished:
            break
    assert rename_index >= 4


def test_failed_write_leaves_table_unchanged(spark, tmp_path):
    table = create_stored_table(spark, tmp_path / "notes")
    failing_df = table.read().withColumn(
        "note", F.raise_error("the disk is full").cast("string")
    )
    with pytest.raises(Exception, match="the disk is full"):
        table.replace(failing_df)
    assert rows(table.read()) == OLD


def test_self_overwrite_succeeds_and_retains_replaced_files(spark, tmp_path):
    table = create_stored_table(spark, tmp_path / "notes")
    old_files = {file.name for file in list_parquet_files(table.path)}
    table.replace(table.read().withColumn("note", F.upper("note")))
    assert rows(table.read()) == [("OLD", 1), ("OLD", 2)]
    assert {
        file.name for file in list_parquet_files(str(tmp_path / "_loads"))
    } == old_files


def test_replace_partitions_clears_specified_partition_with_no_new_rows(
    spark, tmp_path
):
    table = create_stored_table(spark, tmp_path / "notes")
    table.replace_partitions(create_small_df(spark, [], NOTES_SCHEMA), [(1,), (7,)])
    assert rows(table.read()) == [("old", 2)]
    table.append(create_small_df(spark, [("new", 1)], NOTES_SCHEMA))
    assert rows(table.read()) == [("new", 1), ("old", 2)]


def test_append_rejects_mismatched_schema(spark, tmp_path):
    with pytest.raises(LayoutError, match="bigint"):
        Table(spark, str(tmp_path / "notes"), NOTES_SCHEMA).append(
            create_small_df(spark, [], "note string, month bigint")
        )


def test_missing_table_error_includes_table_name(spark, tmp_path):
    with pytest.raises(MissingTableError, match="nowhere"):
        scan_parquet(spark, str(tmp_path / "nowhere"))


def test_materialize_writes_to_shared_folder(spark):
    materialized_df = materialize(spark.range(3))
    assert all(
        Path(shared_folder(spark)).name in file for file in materialized_df.inputFiles()
    )


def test_cluster_without_shared_folder_raises_configuration_error():
    session = mock.Mock()
    session.conf.get.return_value = (
        session.sparkContext.getCheckpointDir.return_value
    ) = None
    session.sparkContext.master = "yarn"
    with pytest.raises(ConfigurationError, match="spark.checkpoint.dir"):
        shared_folder(session)
