"""Shared fixtures: one local Spark session and the test tables."""

from __future__ import annotations

import os
import sys
import tempfile
from pathlib import Path

import pytest

ROOT = Path(__file__).resolve().parents[1]
if str(ROOT) not in sys.path:
    sys.path.insert(0, str(ROOT))


def data_root() -> Path:
    """The folder holding sf0.001, sf0.01, sf0.1 and odd, from TEST_DATA_DIR."""
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def spark():
    from stratum.session import build_session

    scratch = tempfile.mkdtemp(prefix="stratum-tests-")
    session = build_session(
        "local[8]",
        app_name="stratum-tests",
        conf={
            "spark.ui.enabled": "false",
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.warehouse.dir": f"{scratch}/warehouse",
            "spark.checkpoint.dir": f"{scratch}/checkpoints",
            "spark.driver.memory": "6g",
            "spark.sql.ansi.enabled": "true",
            "spark.ui.showConsoleProgress": "false",
            # Fail instead of silently falling back when generated code is too big.
            "spark.sql.codegen.fallback": "false",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def small_dir() -> str:
    return str(data_root() / "sf0.001")


@pytest.fixture(scope="session")
def odd_dir() -> str:
    return str(data_root() / "odd")


@pytest.fixture(scope="session")
def medium_dir() -> str:
    return str(data_root() / "sf0.01")
