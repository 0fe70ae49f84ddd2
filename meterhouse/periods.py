"""Period parsing, ranges and batching. A period is one calendar month of published data, the unit of every load."""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator, Mapping
from typing import NamedTuple

from meterhouse.errors import ConfigurationError

ALL_MONTHS = tuple(range(1, 13))

# Matches a YYYY-MM label that is not part of a longer number.
PERIOD_PATTERN = r"(?<![0-9])[0-9]{4}-(?:0[1-9]|1[0-2])(?![0-9])"

# About 250 GB of raw trips: enough to saturate a large cluster, but small enough to retry after a failure.
ROWS_PER_LOAD = 10_000_000_000


class Period(NamedTuple):
    """The year and month of a published file."""

    year: int
    month: int

    @classmethod
    def parse(cls, label: str) -> Period:
        """Parse a ``YYYY-MM`` label."""
        if not re.fullmatch(PERIOD_PATTERN, label):
            raise ValueError(f"expected a month as YYYY-MM, got {label!r}")
        return cls(int(label[:4]), int(label[5:]))

    def __str__(self) -> str:
        return f"{self.year:04d}-{self.month:02d}"


def period_range(
    first_year: int, end_year: int, months: Iterable[int] = ALL_MONTHS
) -> list[Period]:
    """Return the given months of each year from ``first_year`` (inclusive) to ``end_year`` (exclusive)."""
    selected_months = sorted(set(months))
    if not selected_months or not set(selected_months) <= set(ALL_MONTHS):
        raise ConfigurationError(
            f"months must be chosen from 1 to 12, got {selected_months}"
        )
    if end_year <= first_year:
        raise ConfigurationError(
            f"the excluded end year {end_year} must come after the first year {first_year}"
        )
    return [
        Period(year, month)
        for year in range(first_year, end_year)
        for month in selected_months
    ]


def batch_periods(
    row_counts: Mapping[Period, int], max_rows: int = ROWS_PER_LOAD
) -> Iterator[list[Period]]:
    """Group periods, oldest first, into batches of at most ``max_rows`` rows; a larger period gets its own batch.

    Each batch is committed independently, so a restarted backfill repeats only the failed batch.
    """
    batch: list[Period] = []
    batch_rows = 0
    for period in sorted(row_counts):
        if batch and batch_rows + row_counts[period] > max_rows:
            yield batch
            batch, batch_rows = [], 0
        batch.append(period)
        batch_rows += row_counts[period]
    if batch:
        yield batch
