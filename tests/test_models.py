import pytest

from meterhouse.catalog import qualified_name, register_stored_tables
from meterhouse.errors import LoadError
from meterhouse.plans.models import (
    TRIP_MODELS,
    Model,
    build_layered_models,
    describe_models,
    materialize_model,
    read_model,
)
from meterhouse.schemas import RAW_ZONES_SCHEMA
from tests.support import column, make_df, make_published_trips, raw_trips, rows, trip


def test_view_reflects_source_changes_and_table_is_stale_until_rebuilt(
    spark, warehouse
):
    warehouse.raw_trips.append(raw_trips(spark, [trip()]))
    register_stored_tables(warehouse)
    view_model = Model("silver", "live")
    table_model = Model("silver", "stored", own_kind="table")
    for model in (view_model, table_model):
        materialize_model(warehouse, model, "SELECT * FROM {raw}.trips")

    warehouse.raw_trips.append(raw_trips(spark, [trip(file="2015-02")]))
    assert rows(describe_models(warehouse, [view_model, table_model])) == [
        ("live", "silver", "view", 2),
        ("stored", "silver", "table", 1),
    ]
    assert (
        materialize_model(
            warehouse, table_model, "SELECT source_month FROM {silver}.live"
        ).count()
        == 2
    )


def test_model_can_switch_materialization(warehouse):
    for i, materialization in enumerate(["table", "view", "table"]):
        model = Model("gold", "answer", own_kind=materialization)
        materialize_model(warehouse, model, f"SELECT {i} AS number")
        assert column(describe_models(warehouse, [model]), "kind") == [materialization]
        assert rows(read_model(warehouse, model)) == [(i,)]


def test_does_not_overwrite_managed_table_with_same_name(spark, warehouse):
    materialize_model(warehouse, Model("silver", "first"), "SELECT 1 AS number")
    spark.range(2).write.saveAsTable(qualified_name(warehouse, "silver", "theirs"))
    for materialization in ("view", "table"):
        with pytest.raises(LoadError, match="managed"):
            materialize_model(
                warehouse,
                Model("silver", "theirs", materialization),
                "SELECT 1 AS number",
            )
    assert rows(read_model(warehouse, Model("silver", "theirs"))) == [(0,), (1,)]


def test_dataframe_cannot_be_materialized_as_view(spark, warehouse):
    with pytest.raises(ValueError, match="SQL definition"):
        materialize_model(warehouse, Model("silver", "live"), spark.range(1))


def test_rerun_replaces_models_despite_failed_data_test(spark, warehouse):
    zones_df = make_df(
        spark,
        [{"locationid": 1, "_zone": "Pier"}, {"locationid": 2}, {"locationid": 2}],
        RAW_ZONES_SCHEMA,
    )
    build_layered_models(warehouse, make_published_trips(spark, [trip()] * 9), zones_df)
    trips = [trip(passenger_count=11), trip(passenger_count=None), trip(pulocationid=3)]
    build_result = build_layered_models(
        warehouse, make_published_trips(spark, trips), zones_df
    )

    assert rows(
        describe_models(warehouse, TRIP_MODELS), "model", "kind", "row_count"
    ) == [
        ("staged_trips", "table", 3),
        ("staged_zones", "table", 3),
        ("trips_with_zones", "table", 2),
    ]
    assert rows(build_result.test_results.filter("NOT passed")) == [
        ("accepted_values_passengers_count", 2, 2, False)
    ]
