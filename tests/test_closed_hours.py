"""Test watermarked hourly windows: exactly-once output and bounded state across restarts and late or invalid data."""

from datetime import timedelta

import pytest
from pyspark.errors import StreamingQueryException

from loadweave.errors import DataError
from loadweave.sources.store import Store
from loadweave.streaming.closed_hours import ClosedHoursJob
from loadweave.streaming.feeds import AppendTable
from tests.awkward_tables import START
from tests.test_streaming import readings


@pytest.fixture
def store(spark, tmp_path):
    job_store = Store(spark, tmp_path)
    job_store.write_rows("threshold", [{"threshold_kw": 10.0}], "threshold_kw double")
    return job_store


def published(result_df, shift=0):
    rows = result_df.drop("threshold_kw").collect()
    return sorted(
        ((row.hour_ts - START) // timedelta(hours=1) - shift, *row[1:]) for row in rows
    )


@pytest.mark.parametrize(
    "shift", [168, -500_000], ids=["as clocks change", "before 1970"]
)
def test_hour_is_published_when_watermark_reaches_window_end(spark, store, shift):
    def process_batch(*rows):
        shifted_rows = (
            (meter, None if hours is None else hours + shift, *rest)
            for meter, hours, *rest in rows
        )
        return published(
            ClosedHoursJob(store, 2, state_partitions=2).take(
                [readings(spark, *shifted_rows)]
            ),
            shift,
        )

    invalid_rows = [(None, 50, 1.0), ("A", None, 1.0), ("A", 90, 1.0, -89)]
    assert (
        process_batch(
            ("A", 0, 4.0), ("A", 0.5, None), ("B", 2.999, 1.0, 0), *invalid_rows
        )
        == []
    )
    first_hour = [(0, 11.0, 2, 3, 1)]
    assert (
        process_batch(("B", 0, 9.0, 2.9999), ("B", 0, 99.0, 3), ("B", 3, 10.0, 0))
        == first_hour
    )
    later_hours = [
        (1, 0.0, 0, 0, 0),
        (2, 1.0, 1, 1, 0),
        (3, 10.0, 1, 1, 0),
        (4, 0.0, 0, 0, 0),
        (5, 0.0, 0, 0, 0),
    ]
    assert process_batch(("A", 8.5, 1.0), ("C", 0, 5.0)) == first_hour + later_hours
    rejection_reasons = sorted(
        row.reason for row in ClosedHoursJob(store, 2).set_aside.read().collect()
    )
    assert rejection_reasons == ["closed", "future", "incomplete", "incomplete", "late"]
    with pytest.raises(DataError, match="close after 2 hours"):
        ClosedHoursJob(store, 3)


def test_state_holds_only_open_windows_and_restart_writes_no_duplicates(
    spark, store, tmp_path, monkeypatch
):
    def ingest_day(day):
        rows = [
            (meter, 24 * day + hour, 4.0) for meter in "ABC" for hour in range(24)
        ] + [(None, 0, 1.0)]
        readings(spark, *rows).write.mode("append").parquet(str(tmp_path / "feed"))
        query = ClosedHoursJob(store, 2, state_partitions=2).start(tmp_path / "feed")
        query.awaitTermination()
        return query.lastProgress.stateOperators[0].numRowsTotal

    def append_then_fail(table, batch_id, batch_df):
        original_append(table, batch_id, batch_df)
        assert "label" not in batch_df.columns, "stopped on purpose"

    original_append = AppendTable.append
    assert ingest_day(0) == 3 * 3
    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="stopped on purpose"
    ):
        patch.setattr(AppendTable, "append", append_then_fail)
        ingest_day(1)
    assert ingest_day(2) == 3 * 3
    assert published(ClosedHoursJob(store, 2).result()) == [
        (hour, 12.0, 3, 3, 1) for hour in range(69)
    ]
    assert ClosedHoursJob(store, 2).set_aside.read().count() == 3
