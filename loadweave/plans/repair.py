"""Clean historical readings so that gaps from outages and clock changes are not treated as zero load."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from loadweave.functions.numbers import finite_or_null
from loadweave.functions.times import epoch_hour_to_timestamp
from loadweave.operators import hourly
from loadweave.operators.labels import total_load
from loadweave.operators.parallel import run_concurrently, repartition_by_keys
from loadweave.sources.store import Store
from loadweave.sources.tables import read_table

# Fill gaps in chunks of this many hours so that a long gap is never materialised as one array in a single row.
_STRETCH_HOURS = 4096


def interpolate_hourly_loads(readings: DataFrame) -> DataFrame:
    """Return each meter's hourly loads from its first to last non-zero reading, linearly interpolating gaps.

    Readings are pre-aggregated before the shuffle, so each meter contributes at most one row per hour.
    """
    hour = F.col("hour")
    meter_window = Window.partitionBy("meter_id").orderBy("hour")
    sums = hourly.hourly_sums(readings).withColumn(
        "active_hour", F.when(F.expr("kw_min != 0 OR kw_max != 0"), hour)
    )
    unbounded_window = meter_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    window_cols = {
        "first_hour": F.min("active_hour").over(unbounded_window),
        "last_hour": F.max("active_hour").over(unbounded_window),
        "next_hour": F.lead("hour").over(meter_window),
        "next_kw": F.lead("load_kw").over(meter_window),
    }
    observed = repartition_by_keys(hourly.with_mean_load(sums), "meter_id").withColumns(
        window_cols
    )
    gap = F.when(hour < F.col("last_hour"), F.col("next_hour") - hour - 1).otherwise(0)
    in_service = observed.filter(
        hour.between(F.col("first_hour"), F.col("last_hour"))
    ).withColumn("gap", gap)
    chunks = in_service.withColumn(
        "start", F.explode(F.sequence(F.lit(0), "gap", F.lit(_STRETCH_HOURS)))
    )
    offsets = F.explode(
        F.sequence("start", F.least(F.col("start") + _STRETCH_HOURS - 1, "gap"))
    )
    is_filled = F.col("step") > 0
    fraction = F.col("step") / (F.col("gap") + 1)
    delta_kw = F.when(
        is_filled, (F.col("next_kw") - F.col("load_kw")) * fraction
    ).otherwise(0.0)
    return chunks.withColumn("step", offsets).select(
        "meter_id",
        epoch_hour_to_timestamp(hour + F.col("step")).alias("hour_ts"),
        (F.col("load_kw") + delta_kw).alias("load_kw"),
        F.when(is_filled, 0).otherwise(F.col("n_readings")).alias("n_readings"),
        F.when(is_filled, F.col("gap")).otherwise(0).cast("long").alias("gap_hours"),
    )


def repair_load_history(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the archive's hourly loads for each meter's service period, interpolating gaps instead of zero-filling.

    The loads are written as hourly ``meter_readings``, so the label and graph jobs can use the output directory
    as their ``data_dir``. Rows without a meter ID, a timestamp or a finite value go to ``quarantine``.
    """
    store = Store(spark, output_dir)
    archive = read_table(spark, data_dir, "archive_readings")
    null_checks = {
        "no_meter": archive.meter_id,
        "no_time": archive.ts,
        "no_finite_kw": finite_or_null(archive.kw),
    }
    reason = F.coalesce(
        *(
            F.when(column.isNull(), reason_code)
            for reason_code, column in null_checks.items()
        )
    )
    readings = interpolate_hourly_loads(
        archive.filter(reason.isNull())
    ).withColumnsRenamed({"hour_ts": "ts", "load_kw": "kw"})
    stored_readings = store.write(
        "meter_readings", readings.withColumn("received_at", F.col("ts"))
    )
    loads = stored_readings.drop("received_at").withColumnsRenamed(
        {"ts": "hour_ts", "kw": "load_kw"}
    )

    n_filled = F.count_if(F.col("gap_hours") > 0).alias("n_filled")
    totals = loads.groupBy("hour_ts").agg(
        total_load(), F.count("*").alias("n_meters"), n_filled
    )
    span_aggs = (
        F.min("hour_ts").alias("first_ts"),
        F.max("hour_ts").alias("last_ts"),
        F.count("*").alias("n_hours"),
    )
    service_report = loads.groupBy("meter_id").agg(
        *span_aggs, n_filled, F.max("gap_hours").alias("longest_gap_hours")
    )
    write_tasks = [
        lambda: store.write(
            "quarantine",
            archive.withColumn("reason", reason).filter(reason.isNotNull()),
        ),
        lambda: store.write("totals", totals),
        lambda: store.write("reports/service", service_report),
    ]
    run_concurrently(spark, write_tasks)
    return loads
