"""Tests for the number of shuffles in an upsert."""

from datetime import datetime
from unittest import mock

from loadweave.operators.staging import create_small_df
from loadweave.plans.deliveries import LatestReadingsTable
from loadweave.sources.store import Store
from loadweave.sources.tables import SCHEMAS


def test_upsert_shuffles_once_with_no_sort_before_shuffle(spark, tmp_path):
    ts, first_received_at, last_received_at = (
        datetime(2023, 3, day) for day in (1, 2, 3)
    )
    rows = [
        {"meter_id": "A", "ts": ts, "kw": kw, "received_at": received_at}
        for kw, received_at in ((2.0, first_received_at), (1.0, last_received_at))
    ]
    readings = LatestReadingsTable(Store(spark, tmp_path))
    with mock.patch.object(
        readings.table.store, "export", wraps=readings.table.store.export
    ) as export_spy:
        readings.upsert(1, create_small_df(spark, rows, SCHEMAS["meter_readings"]))
    plan = export_spy.call_args.args[1]._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange") == 1 and "Sort" not in plan.partition("Exchange")[2]
    assert readings.read().collect() == [
        ("A", ts, 1.0, last_received_at, first_received_at)
    ]
