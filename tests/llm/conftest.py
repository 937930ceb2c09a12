from __future__ import annotations

import os
from pathlib import Path

import pytest


@pytest.fixture(scope="session")
def small_sample_site() -> str:
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.001")
