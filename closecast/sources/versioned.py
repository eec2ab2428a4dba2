"""A keyed Parquet table with atomic, versioned commits.

Rows are partitioned by a hash bucket of the first key column. Each version rewrites the buckets it changes in full
(copy-on-write) to its own folder, and becomes visible only once Spark commits that write. An interruption therefore
leaves either the old table or the new one, never a mix. Writing an existing version is a no-op, so replays are
idempotent.
"""

from collections.abc import Collection, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, pmod, xxhash64
from pyspark.sql.types import StructType

from closecast.partitioning import KeySet, anti_join
from closecast.sources.files import SUCCESS_MARKER_OPTIONS, empty_table
from closecast.sources.workspace import (
    is_committed,
    list_names,
    read_text_file,
    scratch_scope,
    stage,
    write_text_file,
)

BUCKETS_SETTING = "spark.closecast.table.buckets"


@dataclass(frozen=True)
class VersionedTable:
    """A table that supports upserts by key. Keys must be non-null but need not be unique.

    The first version fixes the number of buckets: `BUCKETS_SETTING` if set, otherwise one per core.
    """

    spark: SparkSession
    path: str
    schema: str
    key: Sequence[str]

    @property
    def version(self) -> int | None:
        """The latest committed version, or None before the first commit."""
        candidates = sorted(
            map(int, list_names(self.spark, f"{self.path}/_sources")), reverse=True
        )
        return next(
            (
                version
                for version in candidates
                if is_committed(self.spark, self._folder(version))
            ),
            None,
        )

    def has(self, version: int) -> bool:
        """Return whether the given version or a later one has been committed."""
        latest = self.version
        return latest is not None and latest >= version

    def read(self, keys: KeySet | None = None) -> DataFrame:
        """Read the latest version, optionally filtered to `keys`, which must include the first key column.

        The result is a snapshot and is unaffected by later commits.
        """
        manifest = self._sources()
        if keys is None:
            return self._read(manifest)
        return keys.select(
            self._read(
                manifest, col("bucket").isin(self._buckets_of(keys.keys, manifest))
            )
        )

    def written_after(self, version: int) -> DataFrame:
        """Read all rows in the buckets rewritten after the given version."""
        return self._read(self._sources(), col("commit") > version)

    def read_matching(self, rows: DataFrame, *columns: str) -> DataFrame:
        """Read the table rows that match any of `rows` on the given key columns."""
        return self.read(None if self.version is None else KeySet.of(rows, *columns))

    def arrange(self, rows: DataFrame) -> DataFrame:
        """Add the `bucket` column and repartition the rows to match the table's layout.

        Windows and aggregations by `bucket` and the first key column then need no shuffle. Neither does writing their
        result, as long as it retains `bucket`.
        """
        return rows.withColumn(
            "bucket", self._bucket(self._sources())
        ).repartitionByRange("bucket", self.key[0])

    def overwrite(self, version: int, rows: DataFrame) -> None:
        """Commit a version that replaces the entire table with `rows`."""
        if not self.has(version):
            manifest = self._sources()
            self._commit(
                version, self._bucketed(rows, manifest), manifest, range(len(manifest))
            )

    def replace(self, version: int, keys: KeySet, rows: DataFrame) -> None:
        """Commit a version that replaces `read(keys)` with `rows`. Every new row must match one of the keys."""
        if not self.has(version):
            manifest = self._sources()
            affected_buckets = self._buckets_of(keys.keys, manifest)
            retained_df = self._bucketed(
                keys.reject(self._read(manifest, col("bucket").isin(affected_buckets))),
                manifest,
            )
            self._commit(
                version,
                retained_df.union(self._bucketed(rows, manifest)),
                manifest,
                set(affected_buckets),
            )

    def merge(
        self, version: int, rows: DataFrame, removed_keys: DataFrame | None = None
    ) -> None:
        """Commit a version that deletes the existing rows matching `removed_keys` and upserts `rows` by key.

        `removed_keys` may omit any key column except the first.
        """
        if self.version is None or self.has(version):
            return self.overwrite(version, rows)
        with scratch_scope(self.spark):
            manifest, rows = self._sources(), stage(self._declared(rows), "changes")
            deletes_df = rows.limit(0) if removed_keys is None else removed_keys
            affected_buckets = self._buckets_of(
                rows.select(self.key[0]).union(deletes_df.select(self.key[0])), manifest
            )
            retained_df = self._read(manifest, col("bucket").isin(affected_buckets))
            retained_df = anti_join(
                retained_df,
                deletes_df.select(
                    *(column for column in self.key if column in deletes_df.columns)
                ),
            )
            self._commit(
                version,
                self._overlaid(retained_df, rows, manifest),
                manifest,
                set(affected_buckets),
            )

    def _overlaid(
        self, old_df: DataFrame, new_df: DataFrame, manifest: list[int]
    ) -> DataFrame:
        """Upsert `new_df` into `old_df`, using a single shuffle to both match keys and cluster rows by bucket."""
        union_df = old_df.withColumn("_is_new", lit(False)).union(
            new_df.withColumn("_is_new", lit(True))
        )
        union_df = union_df.withColumn(
            "bucket", self._bucket(manifest)
        ).repartitionByRange("bucket", *self.key)
        flagged_df = union_df.withColumn(
            "_has_new", F.max("_is_new").over(Window.partitionBy("bucket", *self.key))
        )
        return flagged_df.where("_is_new = _has_new").drop("_is_new", "_has_new")

    def _bucketed(self, rows: DataFrame, manifest: list[int]) -> DataFrame:
        bucketed_df = self._declared(rows).withColumn("bucket", self._bucket(manifest))
        return (
            bucketed_df
            if "bucket" in rows.columns
            else bucketed_df.hint("rebalance", "bucket")
        )

    def _sources(self) -> list[int]:
        """Return the manifest: the version that last wrote each bucket, or -1 for every bucket of a new table."""
        if (version := self.version) is not None:
            return list(
                map(
                    int,
                    read_text_file(
                        self.spark, f"{self.path}/_sources/{version}"
                    ).split(),
                )
            )
        if any(
            not name.startswith(("_", "commit="))
            for name in list_names(self.spark, self.path)
        ):
            raise ValueError(
                f"{self.path} holds something other than a versioned table"
            )
        return [-1] * int(
            self.spark.conf.get(
                BUCKETS_SETTING, str(self.spark.sparkContext.defaultParallelism)
            )
        )

    def _commit(
        self,
        version: int,
        bucketed_df: DataFrame,
        manifest: list[int],
        affected_buckets: Collection[int],
    ) -> None:
        new_manifest = (
            version if bucket in affected_buckets else previous
            for bucket, previous in enumerate(manifest)
        )
        write_text_file(
            self.spark,
            f"{self.path}/_sources/{version}",
            " ".join(map(str, new_manifest)),
        )
        writer = bucketed_df.sortWithinPartitions(
            "bucket", *self.key
        ).write.partitionBy("bucket")
        writer.options(
            **SUCCESS_MARKER_OPTIONS, partitionOverwriteMode="static"
        ).parquet(self._folder(version), mode="overwrite")

    def _read(
        self, manifest: list[int], partition_filter: Column | bool = True
    ) -> DataFrame:
        dirs_by_version = {
            version: set(list_names(self.spark, self._folder(version)))
            for version in set(manifest)
        }
        current_dirs = (
            (version, f"bucket={bucket}") for bucket, version in enumerate(manifest)
        )
        paths = [
            f"{self._folder(version)}/{name}"
            for version, name in current_dirs
            if name in dirs_by_version[version]
        ]
        if not paths:
            return empty_table(self.spark, self.schema)
        reader = self.spark.read.schema(
            f"{self.schema}, commit bigint, bucket int"
        ).option("basePath", self.path)
        return (
            reader.parquet(*paths).where(lit(partition_filter)).drop("commit", "bucket")
        )

    def _bucket(self, manifest: list[int]) -> Column:
        return pmod(xxhash64(self.key[0]), lit(len(manifest))).cast("int")

    def _buckets_of(self, rows: DataFrame, manifest: list[int]) -> list[int]:
        return [
            bucket
            for (bucket,) in rows.select(self._bucket(manifest)).distinct().collect()
        ]

    def _declared(self, rows: DataFrame) -> DataFrame:
        return rows.to(StructType.fromDDL(self.schema))

    def _folder(self, version: int) -> str:
        return f"{self.path}/commit={version}"
