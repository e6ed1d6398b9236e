"""Exactly-once upserts into plain Parquet that rewrite only the buckets affected by a batch.

Rows are hash-bucketed by key. Each bucket is double-buffered across two partitions: a batch writes to the
inactive partition of every bucket it changes, then commits a manifest listing the active partitions. After a
failure, Spark retries the batch with the same id, and the retry reads the same pre-batch snapshot. Storage is
bounded at two partitions per bucket and two manifests, regardless of the number of batches.
"""

import json
from contextlib import suppress
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import lit, pmod, when, xxhash64
from pyspark.sql.types import StructType

from crashlake.operators.lookup import lookup_join
from crashlake.schemas import INT, columns, concat_schemas
from crashlake.sources.filesystem import read_text, write_text
from crashlake.sources.lakehouse import Lakehouse
from crashlake.sources.partitioned import PartitionedStore

# Only applies when a table is first written. Aim for about 100 MB per bucket.
BUCKETS_SETTING = "spark.crashlake.streamBuckets"

# Batch id of the initial load, which precedes the stream's first batch.
INITIAL_BATCH = -1


class Manifest(NamedTuple):
    batch_id: int
    side: int  # which of the two files holds this manifest
    n_buckets: int
    parts: list[int]  # active partitions; bucket b alternates between 2b and 2b + 1


@dataclass(frozen=True)
class KeyedTable:
    """A bucketed table maintained by a single stream. Without ``keys`` it has one bucket, for small aggregates."""

    lake: Lakehouse
    name: str
    schema: StructType
    keys: tuple[str, ...] = ()

    @property
    def store(self) -> PartitionedStore:
        return self.lake.store(
            self.name, concat_schemas(self.schema, columns(part=INT))
        )

    def read(self) -> DataFrame:
        """Read the table as of the last committed batch. The result is empty before the first commit."""
        manifests = self.manifests()
        return self.store.read_partitions(
            manifests[-1].parts if manifests else []
        ).drop("part")

    def load_once(self, df: DataFrame) -> None:
        """Write ``df`` as the initial load, unless the table is already initialized."""
        if not self.manifests():
            Update(self, INITIAL_BATCH, self._before(INITIAL_BATCH), set()).replace(df)

    def update(self, batch_df: DataFrame, batch_id: int) -> "Update":
        """Begin an update scoped to the buckets that the keys in ``batch_df`` hash to."""
        base = self._before(batch_id)
        buckets = {part // 2 for part in base.parts}
        if buckets and self.keys:
            buckets &= self.store.partitions_of(
                batch_df.select(self.bucket(base).alias("part"))
            )
        return Update(self, batch_id, base, buckets)

    def bucket(self, manifest: Manifest) -> Column:
        return pmod(xxhash64(lit(self.name), *self.keys), lit(manifest.n_buckets)).cast(
            "int"
        )

    def manifests(self) -> list[Manifest]:
        """Return the committed manifests, oldest first. Partially written ones fail to parse and are skipped."""
        committed = []
        for side in (0, 1):
            with suppress(json.JSONDecodeError):
                committed.append(
                    Manifest(
                        **json.loads(
                            read_text(self.lake.spark, self.manifest_path(side))
                        )
                    )
                )
        return sorted(committed)

    def manifest_path(self, side: int) -> str:
        return f"{self.store.root}/_manifest-{side}.json"

    def _before(self, batch_id: int) -> Manifest:
        spark = self.lake.spark
        manifests = self.manifests()
        if manifests and manifests[-1].batch_id > batch_id:
            raise ValueError(
                f"{self.store.root} is ahead of the stream's checkpoint; restore the two together."
            )
        n_buckets = int(
            spark.conf.get(
                BUCKETS_SETTING, spark.conf.get("spark.sql.shuffle.partitions")
            )
        )
        empty_manifest = Manifest(
            INITIAL_BATCH - 1, 1, n_buckets if self.keys else 1, []
        )
        return max(
            [
                empty_manifest,
                *(manifest for manifest in manifests if manifest.batch_id < batch_id),
            ]
        )


@dataclass(frozen=True)
class Update:
    """A single batch's update, scoped to the affected buckets."""

    table: KeyedTable
    batch_id: int
    base: Manifest
    buckets: set[int]

    def stored(self) -> DataFrame:
        """Read the affected buckets as they were before this batch. No other partition is listed or read."""
        parts = [part for part in self.base.parts if part // 2 in self.buckets]
        return self.table.store.read_partitions(parts).drop("part")

    def upsert(self, df: DataFrame, delete_keys: DataFrame | None = None) -> None:
        """Delete existing rows that match ``delete_keys`` (by default, the keys in ``df``) and insert ``df``."""
        keys = (df if delete_keys is None else delete_keys).select(*self.table.keys)
        unchanged = lookup_join(self.stored(), keys, self.table.keys, "left_anti")
        self.replace(unchanged.unionByName(df.select(unchanged.columns)))

    def replace(self, df: DataFrame) -> None:
        """Overwrite the affected buckets with ``df`` and commit. A no-op if this batch is already committed."""
        table = self.table
        if any(manifest.batch_id == self.batch_id for manifest in table.manifests()):
            return
        even_part = 2 * table.bucket(self.base)
        inactive_part = when(even_part.isin(self.base.parts), even_part + 1).otherwise(
            even_part
        )
        written_parts = table.store.write_partitions(
            df.withColumn("part", inactive_part)
        )
        active_parts = sorted(
            written_parts.union(
                part for part in self.base.parts if part // 2 not in self.buckets
            )
        )
        manifest = Manifest(
            self.batch_id, 1 - self.base.side, self.base.n_buckets, active_parts
        )
        write_text(
            table.lake.spark,
            table.manifest_path(manifest.side),
            json.dumps(manifest._asdict()),
        )
