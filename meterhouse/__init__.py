"""Meterhouse: a taxi-trip warehouse on Apache Spark.

Monthly trip files are ingested into a raw layer and transformed into a star schema and layered models. The data
feeds quality checks, reports, streaming jobs and ML models. See the README for an overview.
"""

from meterhouse.functions.validity import TripLimits
from meterhouse.periods import Period
from meterhouse.session import build_session
from meterhouse.warehouse import Warehouse

__all__ = ["Period", "TripLimits", "Warehouse", "build_session"]
