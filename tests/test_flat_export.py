"""Tests for line ordering and shuffle behaviour in the flat window export."""

from datetime import datetime, timedelta
from pathlib import Path
from unittest import mock

import pytest

from loadweave.limits import CONF_PREFIX
from loadweave.operators.calendar import SPLITS
from loadweave.plans import loads
from loadweave.sources.store import Store
from tests.awkward_tables import write_table


def write_synthetic_readings(folder: Path, n_hours: int) -> str:
    """Write synthetic readings for seven meters, so the last block is incomplete at three meters per line."""
    timestamps = [
        datetime(2023, 1, 2) + timedelta(hours=hour) for hour in range(n_hours)
    ]
    rows = [
        (f"M{n}", ts, (hour + n) ** 2 % 97 - 9.5, ts)
        for n in range(7)
        for hour, ts in enumerate(timestamps)
    ]
    write_table(folder, "meter_readings", rows)
    return str(folder)


def test_lines_are_neither_shuffled_nor_sorted(spark, tmp_path):
    with mock.patch.object(Store, "export") as mock_export:
        loads.flat_window_export(
            spark, write_synthetic_readings(tmp_path, 600), meters_per_line=3
        )
    plan = mock_export.call_args.args[1]._jdf.queryExecution().executedPlan().toString()
    post_window_plan = plan.partition("Window")[0]
    assert "Exchange" not in post_window_plan and "Sort" not in post_window_plan


@pytest.mark.parametrize(
    ("n_hours", "limits"),
    [
        (24, {}),
        (25, {}),
        (100, {}),
        (300, {"periodHours": 50, "broadcastBytes": 0}),
        (300, {"taskRows": 93}),
    ],
)
def test_each_split_is_written_in_time_order(spark, tmp_path, n_hours, limits):
    session = spark.newSession()
    for name, value in limits.items():
        session.conf.set(CONF_PREFIX + name, value)
    lines_df = loads.flat_window_export(
        session,
        write_synthetic_readings(tmp_path, n_hours),
        tmp_path / "out",
        meters_per_line=3,
    )
    expected = lines_df.orderBy("target_ts", "block_no").collect()
    assert len(expected) == 3 * (n_hours - 24)
    for split in SPLITS:
        part_files = sorted(
            Path(
                Store(session, tmp_path / "out").path("flat_windows"), f"split={split}"
            ).glob("part-*")
        )
        written_lines = "".join(path.read_text() for path in part_files).splitlines()
        assert written_lines == [row.line for row in expected if row.split == split]
