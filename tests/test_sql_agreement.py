"""Tests that each job with a reference SQL statement returns the same rows as that statement."""

import importlib
import pkgutil

import pytest

from loadweave import plans, streaming
from tests.comparison import assert_same_rows, run_sql


def _find_jobs_with_sql() -> dict:
    jobs_with_sql = {}
    for package in (plans, streaming):
        for module in pkgutil.iter_modules(package.__path__, f"{package.__name__}."):
            if module.name.endswith("_sql"):
                statements = vars(importlib.import_module(module.name))
                jobs = vars(importlib.import_module(module.name.removesuffix("_sql")))
                jobs_with_sql |= {
                    name: (job, statements[name.upper()])
                    for name, job in jobs.items()
                    if callable(job) and name.upper() in statements
                }
    return jobs_with_sql


JOBS = _find_jobs_with_sql()

# Together, these jobs cover every operation that combines or splits the periods of a series.
PERIOD_DEPENDENT_JOBS = [
    "flat_window_export",
    "graph_readout",
    "hour_coverage_audit",
    "hourly_wide_export",
    "lag_features",
    "meter_activation",
    "meter_variance_screen",
    "minmax_fit",
    "peak_quantile_labels",
    "prepare_by_label_scheme",
    "resample_hourly",
    "weighted_graph_propagation",
]


def _assert_matches_sql(session, job_name: str, data_dir: str) -> None:
    job, statement = JOBS[job_name]
    expected = run_sql(statement, data_dir)
    assert expected.num_rows
    assert_same_rows(job(session, data_dir), expected)


# The edge-case files all end too late to form an initial delivery; ``test_preparation`` has inputs for that job.
@pytest.mark.parametrize(
    "name", [name for name in JOBS if name != "extend_preparation"]
)
def test_matches_sql_on_edge_case_tables(spark, awkward_dir, name):
    _assert_matches_sql(spark, name, awkward_dir)


@pytest.mark.parametrize("name", PERIOD_DEPENDENT_JOBS)
def test_matches_sql_when_series_span_multiple_periods(
    short_periods, awkward_dir, name
):
    _assert_matches_sql(short_periods, name, awkward_dir)
