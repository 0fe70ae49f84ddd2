"""Layered models: named queries materialized as tables or views."""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass
from typing import Literal, NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterhouse.catalog import (
    LAYERS,
    database_name,
    qualified_name,
    overwrite_external_table,
    create_or_replace_view,
)
from meterhouse.operators.cleaning import filter_not_null
from meterhouse.operators.columns import union_all
from meterhouse.operators.staging import join_trip_zones, stage_trips, stage_zones
from meterhouse.quality.constraints import check_trip_model
from meterhouse.summaries import materialize_and_log
from meterhouse.warehouse import Warehouse

Materialization = Literal["table", "view"]

LAYER_MATERIALIZATIONS: dict[str, Materialization] = {
    "bronze": "table",
    "silver": "view",
    "gold": "table",
}


@dataclass(frozen=True)
class Model:
    """A model's place in the warehouse. ``own_kind`` overrides how its layer stores models."""

    layer: str
    name: str
    own_kind: Materialization | None = None

    def __post_init__(self) -> None:
        if self.layer not in LAYER_MATERIALIZATIONS:
            raise ValueError(
                f"models belong in one of {', '.join(LAYER_MATERIALIZATIONS)}, not in {self.layer!r}"
            )
        if self.own_kind not in (None, "table", "view"):
            raise ValueError(f"a model is a table or a view, not a {self.own_kind!r}")

    @property
    def kind(self) -> Materialization:
        """Whether the model is materialized as a table or a view."""
        return self.own_kind or LAYER_MATERIALIZATIONS[self.layer]


STAGED_TRIPS = Model("bronze", "staged_trips")
STAGED_ZONES = Model("bronze", "staged_zones")
TRIPS_WITH_ZONES = Model("silver", "trips_with_zones", own_kind="table")
TRIP_MODELS = (STAGED_TRIPS, STAGED_ZONES, TRIPS_WITH_ZONES)


class BuiltModels(NamedTuple):
    """The materialized ``trips_with_zones`` model and its data test results."""

    trips_with_zones: DataFrame
    test_results: DataFrame


def materialize_model(
    warehouse: Warehouse, model: Model, definition: DataFrame | str
) -> DataFrame:
    """Create or replace a model in the Spark catalog and return it.

    A table stores the rows as of build time, while a view is evaluated on each read. A SQL ``definition``
    references its sources by layer, as in ``SELECT * FROM {raw}.trips``. Views require a SQL definition.
    """
    if isinstance(definition, str):
        for layer in LAYERS:
            definition = definition.replace(
                f"{{{layer}}}", database_name(warehouse, layer)
            )
    if model.kind == "table":
        df = (
            warehouse.spark.sql(definition)
            if isinstance(definition, str)
            else definition
        )
        overwrite_external_table(warehouse, model.layer, model.name, df)
    elif isinstance(definition, str):
        create_or_replace_view(warehouse, model.layer, model.name, definition)
    else:
        raise ValueError(
            f"the view {model.name} needs a SQL definition; a DataFrame can only be a table"
        )
    return read_model(warehouse, model)


def read_model(warehouse: Warehouse, model: Model) -> DataFrame:
    """Read a model from the catalog by name."""
    return warehouse.spark.table(qualified_name(warehouse, model.layer, model.name))


def describe_models(warehouse: Warehouse, models: Iterable[Model]) -> DataFrame:
    """Return each model's layer, materialization as recorded in the catalog, and current row count."""

    def describe(model: Model) -> DataFrame:
        catalog_entry = warehouse.spark.catalog.getTable(
            qualified_name(warehouse, model.layer, model.name)
        )
        metadata = {
            "model": model.name,
            "layer": model.layer,
            "kind": "view" if catalog_entry.tableType == "VIEW" else "table",
        }
        metadata_columns = [
            F.lit(value).alias(name) for name, value in metadata.items()
        ]
        return read_model(warehouse, model).select(
            *metadata_columns, F.count("*").alias("row_count")
        )

    return materialize_and_log("model", union_all(map(describe, models)))


def trips_with_zones(
    staged_trips_df: DataFrame, staged_zones_df: DataFrame
) -> DataFrame:
    """Join zone names to staged trips, dropping trips with a null passenger count or an unmatched zone."""
    return join_trip_zones(
        filter_not_null(staged_trips_df, ["passengers_count"]), staged_zones_df
    )


def build_layered_models(
    warehouse: Warehouse, trips_df: DataFrame, zones_df: DataFrame
) -> BuiltModels:
    """Stage trips and zones in bronze, join them in silver, and run the data tests on the result."""
    staged_trips_df = materialize_model(warehouse, STAGED_TRIPS, stage_trips(trips_df))
    staged_zones_df = materialize_model(warehouse, STAGED_ZONES, stage_zones(zones_df))
    joined_df = materialize_model(
        warehouse, TRIPS_WITH_ZONES, trips_with_zones(staged_trips_df, staged_zones_df)
    )
    return BuiltModels(
        joined_df,
        materialize_and_log("data test", check_trip_model(joined_df, staged_zones_df)),
    )
