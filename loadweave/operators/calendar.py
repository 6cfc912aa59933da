"""The hourly calendar shared by all meters."""

from dataclasses import dataclass, replace
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loadweave.functions.times import epoch_hour_to_timestamp
from loadweave.limits import DEFAULTS, limit

SPLITS = ("train", "val", "test")
TRAIN_FRACTION = 0.7
VAL_FRACTION = 0.15
WINDOW_HOURS = 24

_HOURS_PER_TASK = 100_000
# Upper bound on the size of any value in an hourly table (number, timestamp or split name).
_BYTES_PER_VALUE = 24


@dataclass(frozen=True)
class Calendar:
    """A contiguous range of hours from the first to the last reading, indexed from 0 by ``hour_index``.

    The range can be any length. Series are partitioned into periods of ``period_hours``, numbered from the Unix epoch.
    ``cuts`` holds the start indices of the validation and test splits and overrides the default split fractions.
    """

    first_hour: int
    n_hours: int
    period_hours: int = DEFAULTS["periodHours"]
    cuts: tuple[int, int] | None = None

    @classmethod
    def between(
        cls, spark: SparkSession, first_hour: int | None, last_hour: int | None
    ) -> "Calendar":
        """Build the calendar for an inclusive range of epoch hours. Null bounds give an empty calendar."""
        if first_hour is None:
            return cls(0, 0)
        return cls(first_hour, last_hour - first_hour + 1, period_hours(spark))

    @classmethod
    def covering(cls, df: DataFrame) -> "Calendar":
        """Build the calendar that spans the DataFrame's ``hour`` column."""
        return cls.between(
            df.sparkSession, *df.agg(F.min("hour"), F.max("hour")).first()
        )

    def split_after(self, train_end: str, val_end: str) -> "Calendar":
        """Return a copy whose splits end at the given wall-clock times (inclusive) instead of at fixed fractions."""
        end_times = map(datetime.fromisoformat, (train_end, val_end))
        end_hours = [
            (time - datetime(1970, 1, 1)) // timedelta(hours=1) for time in end_times
        ]
        if end_hours[0] > end_hours[1]:
            raise ValueError(
                f"validation cannot end at {val_end}, before training ends at {train_end}"
            )
        return replace(
            self,
            cuts=tuple(
                min(max(end + 1 - self.first_hour, 0), self.n_hours)
                for end in end_hours
            ),
        )

    @property
    def last_hour(self) -> int:
        """The last epoch hour in the calendar."""
        return self.first_hour + self.n_hours - 1

    @property
    def n_calibration(self) -> int:
        """The number of training hours, which are used to fit thresholds, scalers and graphs."""
        return self.cuts[0] if self.cuts else int(self.n_hours * TRAIN_FRACTION)

    @property
    def n_before_test(self) -> int:
        """The total number of hours in the train and validation splits."""
        return (
            self.cuts[1]
            if self.cuts
            else self.n_calibration + int(self.n_hours * VAL_FRACTION)
        )

    @property
    def periods(self) -> range:
        """The period numbers that overlap the calendar."""
        return range(
            self.first_hour // self.period_hours,
            self.last_hour // self.period_hours + 1,
        )

    def start_of(self, period: Column, lead: int = 0) -> Column:
        """Return the hour index ``lead`` hours before the start of a period, clamped to the calendar bounds."""
        return F.least(
            F.greatest(period * self.period_hours - (self.first_hour + lead), F.lit(0)),
            F.lit(self.n_hours),
        )

    def hours(self, spark: SparkSession) -> DataFrame:
        """Return a DataFrame with one ``hour_index`` row per hour."""
        indices = spark.range(0, self.n_hours, 1, 1 + self.n_hours // _HOURS_PER_TASK)
        return indices.select(F.col("id").cast("int").alias("hour_index"))

    def time_of(self, hour_index: Column) -> Column:
        """Convert an hour index to the timestamp at which that hour starts."""
        return epoch_hour_to_timestamp(hour_index + self.first_hour)

    def split_of(self, hour_index: Column) -> Column:
        """Return the chronological split (train, val or test) that an hour belongs to."""
        holdout_split = F.when(hour_index < self.n_before_test, "val").otherwise("test")
        return F.when(hour_index < self.n_calibration, "train").otherwise(holdout_split)

    def can_broadcast(self, hourly_df: DataFrame) -> bool:
        """Check whether a table with at most one row per hour fits within the broadcast size limit."""
        return self.n_hours * len(hourly_df.columns) * _BYTES_PER_VALUE <= limit(
            hourly_df.sparkSession, "broadcastBytes"
        )

    def join(
        self, df: DataFrame, hourly_df: DataFrame, how: str = "inner"
    ) -> DataFrame:
        """Join a table with at most one row per hour on ``hour_index``, broadcasting it only if it is small."""
        return df.join(
            hourly_df.hint("broadcast" if self.can_broadcast(hourly_df) else "merge"),
            "hour_index",
            how,
        )


def period_hours(spark: SparkSession) -> int:
    """Return the session's period length, at least one window so that a period covers the next one's lookback."""
    return max(limit(spark, "periodHours"), WINDOW_HOURS)
