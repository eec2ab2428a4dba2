"""Progress tracking that lets long-running jobs resume after an interruption."""

import logging
import math
from collections.abc import Callable, Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from functools import partial

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import bit_xor, lit, pmod, xxhash64
from pyspark.sql.types import StructType

from closecast.sources.files import list_data_files, read_parquet
from closecast.sources.workspace import (
    list_names,
    read_text_file,
    require_path,
    scratch_scope,
    write_text_file,
)

log = logging.getLogger(__name__)

CHUNK_ROWS_SETTING = "spark.closecast.resume.lotRows"
DEFAULT_CHUNK_ROWS_PER_CORE = 100_000
MAX_CHUNKS = 256
MAX_FILES_PER_TASK = 16
MAX_CONCURRENT_CHUNKS = 3


@dataclass(frozen=True)
class Chunk:
    """All bars for a subset of tickers, and the output path for their results."""

    name: str
    bars: DataFrame
    output: str


@dataclass(frozen=True)
class Progress:
    """Tracks completed steps with marker files in the output folder, each holding the input fingerprint."""

    spark: SparkSession
    folder: str
    fingerprint: str

    @classmethod
    def of(
        cls, spark: SparkSession, folder: str, input_path: str, settings: object = None
    ) -> "Progress":
        """Create a tracker for the current input files. Steps completed with other files or settings are rerun."""
        files_df = list_data_files(spark, require_path(spark, input_path))
        digest = files_df.agg(bit_xor(xxhash64(*files_df.columns))).first()[0]
        return cls(spark, folder, f"input={digest} settings={settings!r}")

    def run(self, step: str, action: Callable[[], object]) -> None:
        """Run a step unless it has completed. `action` must overwrite any partial output of an interrupted attempt."""
        marker_path = f"{self.folder}/_progress/{step}"
        if read_text_file(self.spark, marker_path) == self.fingerprint:
            log.info("Skipping finished step %s in %s", step, self.folder)
            return
        write_text_file(self.spark, marker_path, "started")
        action()
        write_text_file(self.spark, marker_path, self.fingerprint)

    def run_in_lots(
        self, table: str, bars: DataFrame, write: Callable[[Chunk], None]
    ) -> list[Chunk]:
        """Partition the bars into chunks by ticker, call `write` for each incomplete chunk, and return all chunks.

        Chunks are sized to occupy the cluster briefly, which bounds the work lost to an interruption. The partitioned
        input is saved first, so a resumed run sees the same chunks even on a cluster of a different size.
        """
        partitioned_path = f"{self.folder}/{table}_input"
        self.run(
            f"{table}-deal", partial(_partition_into_chunks, bars, partitioned_path)
        )
        chunks = [
            Chunk(
                name,
                read_parquet(self.spark, f"{partitioned_path}/{name}", bars.schema),
                f"{self.folder}/{table}/{name}",
            )
            for name in list_names(self.spark, partitioned_path)
            if name.startswith("lot=")
        ]
        for_each_chunk(
            chunks,
            lambda chunk: self.run(f"{table}-{chunk.name}", partial(write, chunk)),
        )
        return chunks


def for_each_chunk(chunks: Sequence[Chunk], action: Callable[[Chunk], None]) -> None:
    """Process a few chunks concurrently so straggler tasks don't leave the cluster idle. A failure aborts the run."""

    def process_chunk(chunk: Chunk) -> None:
        with scratch_scope(chunk.bars.sparkSession):
            action(chunk)

    with ThreadPoolExecutor(MAX_CONCURRENT_CHUNKS) as pool:
        calls = [
            partial(
                inheritable_thread_target(chunk.bars.sparkSession)(process_chunk), chunk
            )
            for chunk in chunks
        ]
        list(pool.map(lambda call: call(), calls))


def read_chunks(
    spark: SparkSession, paths: list[str], schema: StructType | str
) -> DataFrame:
    """Read the Parquet output of all chunks into one DataFrame."""
    return spark.read.schema(schema).parquet(*paths)


def _partition_into_chunks(bars: DataFrame, path: str) -> None:
    spark = bars.sparkSession
    default_rows = DEFAULT_CHUNK_ROWS_PER_CORE * spark.sparkContext.defaultParallelism
    num_chunks = min(
        math.ceil(
            bars.count() / int(spark.conf.get(CHUNK_ROWS_SETTING, str(default_rows)))
        ),
        MAX_CHUNKS,
    )
    chunked_df = bars.withColumn("lot", pmod(xxhash64("name"), lit(max(num_chunks, 1))))
    if num_chunks > MAX_FILES_PER_TASK:
        chunked_df = chunked_df.hint("rebalance", "lot")
    chunked_df.write.partitionBy("lot").parquet(path, mode="overwrite")
