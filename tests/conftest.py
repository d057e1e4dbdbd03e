"""Fixtures shared by all tests."""

from __future__ import annotations

import shutil

import pytest

from martwright.runtime import build_session, create_small_dataframe
from martwright.sources.extracts import Extracts
from martwright.warehouse.loading import load_initial
from martwright.warehouse.store import Warehouse
from tests.odd_extracts import generate_edge_case_rows
from tests.small_shop import SHOP_EXTRACTS
from tests.support import get_sample_folder, write_extracts


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "6g",
        "spark.ui.showConsoleProgress": "false",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("scratch")),
        # A time zone with DST gaps at midnight exposes any dependence on the session time zone.
        "spark.sql.session.timeZone": "America/Sao_Paulo",
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture
def frame(spark):
    """Build a DataFrame from a DDL schema string and rows; single-column rows may be scalars."""

    def build(ddl, rows):
        return create_small_dataframe(
            spark, [row if isinstance(row, tuple) else (row,) for row in rows], ddl
        )

    return build


@pytest.fixture
def configure(spark):
    """Override Spark session settings for the duration of a test."""
    original_settings = {}

    def override_settings(settings):
        for name, value in settings.items():
            original_settings.setdefault(name, spark.conf.get(name))
            spark.conf.set(name, value)

    yield override_settings
    for name, value in original_settings.items():
        spark.conf.set(name, value)


@pytest.fixture(scope="session")
def sample():
    return get_sample_folder("sf0.01")


@pytest.fixture(scope="session")
def odd(tmp_path_factory):
    return write_extracts(
        tmp_path_factory.mktemp("odd"), **generate_edge_case_rows(seed=1)
    )


@pytest.fixture(scope="session")
def empty(tmp_path_factory):
    return write_extracts(tmp_path_factory.mktemp("empty"))


@pytest.fixture(params=["sample", "odd", "empty"])
def source(request):
    """Parametrize a test over the sample, edge-case and empty extract folders."""
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="session")
def shop(tmp_path_factory):
    """Write the extracts of the small shop dataset and return their folder."""
    return write_extracts(tmp_path_factory.mktemp("shop"), **SHOP_EXTRACTS)


@pytest.fixture(scope="session")
def first_load(spark, shop, tmp_path_factory):
    """Return the small shop's warehouse after an uninterrupted initial load. Tests must not modify it."""
    warehouse = Warehouse(spark, str(tmp_path_factory.mktemp("first-load")))
    load_initial(warehouse, Extracts(spark, shop))
    return warehouse


@pytest.fixture
def loaded(first_load, tmp_path):
    """Return the path to a per-test copy of the ``first_load`` warehouse."""
    return str(shutil.copytree(first_load.root.uri, tmp_path / "warehouse"))
