"""Streaming consumers that ingest raw feeds into tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from closecast.functions.dates import floor_minutes
from closecast.operators.bars import TICK_ORDER, resample
from closecast.operators.updates import BarStore
from closecast.sources.deliveries import load, load_log
from closecast.sources.files import read_parquet_or_empty, write_parquet
from closecast.sources.versioned import VersionedTable
from closecast.streaming.archive import TickArchive
from closecast.streaming.consumer import Consumer

_LOG_SCHEMA = (
    "file_id bigint, accepted boolean, loaded_rows bigint, rejected_lines bigint"
)
_WINDOW_SCHEMA = (
    "name string, window_start timestamp_ntz, open double, high double, low double, close double, "
    "volume bigint, bar_count bigint"
)


class FileIngest(Consumer):
    """Appends incoming CSV files to the `panel`, `quarantine` and `log` tables.

    Each micro-batch overwrites its own partition in all three, so replays are idempotent. The log is written last.
    """

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        partition = f"batch_no={batch_id}"
        panel_df, rejected_df = load(
            batch_df,
            f"{self.folder}/panel/{partition}",
            f"{self.folder}/quarantine/{partition}",
        )
        write_parquet(
            load_log(batch_df, panel_df, rejected_df), f"{self.folder}/log/{partition}"
        )

    def result(self) -> DataFrame:
        return read_parquet_or_empty(
            self.spark, f"{self.folder}/log", _LOG_SCHEMA
        ).drop("batch_no")


class CurrentBars(Consumer):
    """Applies the change feed to a `BarStore`."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        super().__init__(spark, folder)
        self.store = BarStore(spark, f"{folder}/bars")

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        self.store.apply(batch_df, version=batch_id + 1)

    def result(self) -> DataFrame:
        return self.store.bars().drop("origin")


class BarResampler(Consumer):
    """Resamples the intraday feed into tumbling windows, updating a window whenever a bar arrives for it.

    Late bars are never dropped. The stream is stateless: each micro-batch recomputes the windows of the affected
    hours from the archive.
    """

    def __init__(self, spark: SparkSession, folder: str, minutes: int = 5) -> None:
        if minutes < 1 or 60 % minutes:
            raise ValueError(
                f"Windows must divide the hour, which {minutes} minutes don't"
            )
        super().__init__(spark, folder)
        self.minutes = minutes
        self.archive = TickArchive(spark, f"{folder}/archive")
        self.windows = VersionedTable(
            spark, f"{folder}/windows", _WINDOW_SCHEMA, ["name", "window_start"]
        )

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        updated_hours = self.archive.add(batch_df, batch_id)
        window_start = floor_minutes(col("ts"), self.minutes).alias("window_start")
        self.windows.merge(
            batch_id,
            resample(self.archive.bars_of(updated_hours), window_start, TICK_ORDER),
        )

    def result(self) -> DataFrame:
        return self.windows.read()
