"""Shared fixtures for the Spark session and the snapshot folders used by the tests."""

from __future__ import annotations

import pytest

from orderloom import build_session
from tests.odd_data import (
    make_edge_case_export,
    make_next_edge_case_export,
    make_edge_case_warehouse,
)
from tests.support import sample_folder, write_snapshot


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        "orderloom-tests",
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.driver.memory": "4g",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
            # Use a zone with daylight saving time to verify that results do not depend on the session time zone.
            "spark.sql.session.timeZone": "America/New_York",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def small_sample() -> str:
    return sample_folder("sf0.001")


@pytest.fixture(scope="session")
def sample() -> str:
    return sample_folder("sf0.01")


@pytest.fixture(scope="session")
def odd(tmp_path_factory) -> str:
    export = make_edge_case_export(sound_keys=True)
    next_export = make_next_edge_case_export(
        export, make_edge_case_export(sound_keys=True, seed=2)
    )
    return write_snapshot(
        tmp_path_factory.mktemp("odd"),
        export | next_export | make_edge_case_warehouse(),
    )


@pytest.fixture(scope="session")
def broken_keys(tmp_path_factory) -> str:
    export = make_edge_case_export(sound_keys=False, seed=5)
    next_export = make_next_edge_case_export(
        export, make_edge_case_export(sound_keys=False, seed=6)
    )
    return write_snapshot(tmp_path_factory.mktemp("broken"), export | next_export)


@pytest.fixture(scope="session")
def empty(tmp_path_factory) -> str:
    return write_snapshot(tmp_path_factory.mktemp("empty"), {})
