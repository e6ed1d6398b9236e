"""Snappy-compressed Parquet storage with a single partition column and per-partition overwrites."""

from collections.abc import Collection
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import (
    array,
    bit_xor,
    col,
    collect_set,
    lpad,
    rand,
    regexp_extract,
    when,
    xxhash64,
)
from pyspark.sql.types import StructType

from crashlake.sources.filesystem import exists, list_subfolders
from crashlake.sources.tables import empty_dataframe

NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"

# Partition values are zero-padded because only four-digit years are registered in the catalog.
PARTITION_DIGITS = 4

Partition = int | None


def format_partition_value(key: str) -> Column:
    """Format column ``key`` as it appears in partition folder names, preserving nulls."""
    digits = col(key).cast("string")
    return when(
        col(key).between(0, 10**PARTITION_DIGITS - 1),
        lpad(digits, PARTITION_DIGITS, "0"),
    ).otherwise(digits)


def rebalance_by(df: DataFrame, key: str) -> DataFrame:
    """Rebalance so a small partition goes to one task and a large one is split, even if its rows are duplicates.

    AQE splits by compressed size, and duplicate rows compress to almost nothing. Shuffling a random
    number with each row bounds the rows per task without an extra counting pass. The number affects
    neither partition assignment nor output values, so a retried task produces the same rows.
    """
    padded_df = df.withColumn("_ballast", rand(seed=0)).hint("rebalance", key)
    # The condition is always true. It stops Spark from pruning the random column before the shuffle.
    return padded_df.withColumn(key, when(col("_ballast") < 1, col(key))).drop(
        "_ballast"
    )


@dataclass(frozen=True)
class PartitionedStore:
    """A Parquet dataset under ``root``, partitioned by the schema's last column, including a null partition.

    Partition values are collected to the driver, which is safe because there is only one per folder.
    """

    spark: SparkSession
    root: str
    schema: StructType

    @property
    def key(self) -> str:
        return self.schema.names[-1]

    def folder(self, partition: Partition) -> str:
        if partition is None:
            return f"{self.root}/{self.key}={NULL_PARTITION}"
        return f"{self.root}/{self.key}={partition:0{PARTITION_DIGITS if partition >= 0 else 1}d}"

    def within(self, partitions: Collection[Partition]) -> Column:
        """Return a predicate matching rows in ``partitions``. Filtering on it enables partition pruning."""
        key = col(self.key)
        non_null_match = key.isNotNull() & key.isin(
            [value for value in partitions if value is not None]
        )
        return non_null_match | key.isNull() if None in partitions else non_null_match

    def partitions_of(self, df: DataFrame) -> set[Partition]:
        return {partition for (partition,) in df.select(self.key).distinct().collect()}

    def read(self) -> DataFrame:
        return self.read_path(self.root)

    def read_partition(self, partition: Partition) -> DataFrame:
        """Read one partition without listing the others. Return an empty DataFrame if it does not exist."""
        folder = self.folder(partition)
        return (
            self.read_path(folder)
            if exists(self.spark, folder)
            else empty_dataframe(self.spark, self.schema)
        )

    def read_partitions(self, partitions: Collection[Partition]) -> DataFrame:
        """Read ``partitions``, skipping missing ones, without listing the files of other partitions."""
        existing = (
            {f"{self.root}/{name}" for name in list_subfolders(self.spark, self.root)}
            if partitions
            else set()
        )
        folders = sorted(existing.intersection(map(self.folder, partitions)))
        return (
            self.read_path(*folders)
            if folders
            else empty_dataframe(self.spark, self.schema)
        )

    def read_path(self, *paths: str) -> DataFrame:
        """Read the given folders or files of the store, deriving the partition column from their paths."""
        reader = self.spark.read.schema(self.schema).option("basePath", self.root)
        return reader.parquet(*paths).select(self.schema.names)

    def files(self) -> DataFrame:
        """List the ``path``, ``length`` and partition of every data file without reading its content."""
        files = self.spark.read.load(
            self.root, format="binaryFile", recursiveFileLookup=True
        )
        partition_value = regexp_extract("path", r"=([^/=]*)/[^/]*\z", 1)
        return files.select(
            "path",
            "length",
            partition_value.try_cast(self.schema[self.key].dataType).alias(self.key),
        )

    def versions(self) -> DataFrame:
        """Return a hash of each partition's file paths as its ``version``. Every write generates new file names."""
        return (
            self.files()
            .groupBy(self.key)
            .agg(bit_xor(xxhash64("path")).alias("version"))
        )

    def replace_all(self, df: DataFrame, gathered: bool = False) -> None:
        """Overwrite the entire store with ``df``, removing any partitions that it does not contain.

        Set ``gathered`` to skip the shuffle if ``df`` is already clustered by partition, e.g. read from another store.
        """
        self._write(
            df.select(self.schema.names) if gathered else self._balanced(df), "static"
        )

    def replace_partition(self, partition: Partition, df: DataFrame) -> None:
        """Overwrite one partition with ``df``, which need not include the partition column."""
        output_df = df.select(self.schema.names[:-1])
        output_df.write.parquet(
            self.folder(partition), mode="overwrite", compression="snappy"
        )

    def replace_partitions(
        self, partitions: Collection[Partition], df: DataFrame
    ) -> None:
        """Overwrite ``partitions`` with ``df``, truncating those that get no rows and leaving the rest unchanged.

        ``df`` may read from this store: new files are committed only after every task has succeeded.
        """
        if not partitions:
            return
        written = self.write_partitions(df)
        for partition in set(partitions) - written:
            self.replace_partition(partition, empty_dataframe(self.spark, self.schema))

    def write_partitions(self, df: DataFrame) -> set[Partition]:
        """Dynamically overwrite the partitions present in ``df`` and return them, as observed during the write."""
        observation = Observation()
        # Wrap the key in an array because collect_set would otherwise drop the null partition.
        self._write(
            self._balanced(df).observe(
                observation, collect_set(array(self.key)).alias("keys")
            ),
            "dynamic",
        )
        return {partition for (partition,) in observation.get["keys"]}

    def _balanced(self, df: DataFrame) -> DataFrame:
        """Rebalance ``df``. The shuffle reads all input before any overwrite, so corrupt input causes no data loss."""
        return rebalance_by(df.select(self.schema.names), self.key)

    def _write(self, balanced_df: DataFrame, overwrite_mode: str) -> None:
        output_df = balanced_df.withColumn(self.key, format_partition_value(self.key))
        writer = output_df.write.option("partitionOverwriteMode", overwrite_mode)
        writer.parquet(
            self.root, mode="overwrite", partitionBy=self.key, compression="snappy"
        )
