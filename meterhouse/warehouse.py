"""Where the warehouse keeps its tables: ``<root>/<layer>/<table>``."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import SparkSession
from pyspark.sql.types import StructType

from meterhouse.schemas import (
    FACT_TRIPS_SCHEMA,
    PERIOD_COLUMNS,
    RAW_TRIPS_SCHEMA,
    RAW_ZONES_SCHEMA,
    ZONE_VERSIONS_SCHEMA,
)
from meterhouse.sources.dimension_store import DimensionStore
from meterhouse.sources.tables import Table


@dataclass(frozen=True)
class Warehouse:
    """A directory of tables, organized by layer, on any file system that Spark can write to.

    ``raw`` holds the source data and ``clean`` the star schema; ``bronze``, ``silver`` and ``gold``
    hold models. Each layer maps to the Spark catalog database ``<catalog_prefix><layer>``.
    """

    spark: SparkSession
    root: str
    catalog_prefix: str = ""

    def path(self, *parts: str) -> str:
        """Return a path under the warehouse root."""
        return "/".join([self.root.rstrip("/"), *parts])

    def table(
        self,
        layer: str,
        name: str,
        schema: StructType | None = None,
        partition_by: Sequence[str] = (),
    ) -> Table:
        """Return a handle to a table, which may not exist yet."""
        return Table(self.spark, self.path(layer, name), schema, partition_by)

    @property
    def raw_trips(self) -> Table:
        """All ingested trips, including invalid ones, partitioned by period."""
        return self.table("raw", "trips", RAW_TRIPS_SCHEMA, PERIOD_COLUMNS)

    @property
    def raw_zones(self) -> Table:
        """The most recently loaded zone lookup."""
        return self.table("raw", "zones", RAW_ZONES_SCHEMA)

    @property
    def zone_history(self) -> Table:
        """All versions of the zone lookup, each with its effective-from timestamp."""
        return self.table("raw", "zone_history", ZONE_VERSIONS_SCHEMA)

    @property
    def fact_trips(self) -> Table:
        """One row per valid trip, partitioned by period."""
        return self.table("clean", "fact_trips", FACT_TRIPS_SCHEMA, PERIOD_COLUMNS)

    @property
    def quarantined_facts(self) -> Table:
        """Rows removed from the fact table, stored unchanged."""
        return self.table(
            "clean", "quarantined_facts", FACT_TRIPS_SCHEMA, PERIOD_COLUMNS
        )

    @property
    def dimensions(self) -> DimensionStore:
        """The vendor, payment, pickup and dropoff dimensions."""
        return DimensionStore(self.spark, self.path("clean", "dimensions"))
