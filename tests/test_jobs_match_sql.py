"""Tests that every job expressible in SQL matches DuckDB on sample, edge-case and empty extracts."""

from __future__ import annotations

from importlib import import_module
from importlib.util import find_spec

import pytest

from martwright.cli import JOBS
from tests.support import assert_job_matches_sql


def get_reference_sql(job_name: str) -> str | None:
    module_name = f"{JOBS[job_name].__module__}_sql"
    return (
        getattr(import_module(module_name), job_name.upper(), None)
        if find_spec(module_name)
        else None
    )


@pytest.mark.parametrize("name", [name for name in JOBS if get_reference_sql(name)])
def test_job_matches_reference_sql(spark, name, sample, odd, empty):
    assert_job_matches_sql(
        spark, JOBS[name], get_reference_sql(name), [sample, odd, empty]
    )


def test_only_approximate_iterative_and_compaction_jobs_lack_reference_sql():
    approximate_jobs = {
        name
        for name, job in JOBS.items()
        if job.__module__.endswith(("estimates", "predictions"))
    }
    iterative_jobs = {"cluster_delivery_zones", "trim_outliers_until_stable"}
    assert {
        name for name in JOBS if not get_reference_sql(name)
    } == approximate_jobs | iterative_jobs | {"compact_warehouse"}
