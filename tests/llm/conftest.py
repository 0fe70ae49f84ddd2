from __future__ import annotations

from collections.abc import Callable
from pathlib import Path

import pytest

from meterhouse import scratch


@pytest.fixture
def stored_results(
    tmp_path: Path, monkeypatch: pytest.MonkeyPatch
) -> Callable[[], set[Path]]:
    """Isolate the shared scratch directory per test and return a function that lists its intermediate results."""
    monkeypatch.setattr(
        scratch, "shared_folder", lambda spark: str(tmp_path / "shared")
    )
    return lambda: set(tmp_path.glob("shared/intermediate-*"))
