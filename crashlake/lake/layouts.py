"""Rewrite archived rows from legacy partition layouts into ``year=YYYY`` partitions.

The input rows carry their source ``file_path``, so all files are migrated in a single distributed
write. Reruns overwrite the previous output instead of appending to it.
"""

import logging
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_if, isnotnull, isnull

from crashlake.functions.paths import is_parquet, extract_number
from crashlake.operators.controls import check_same_counts
from crashlake.schemas import CURATED, INT
from crashlake.sources.lakehouse import Lakehouse
from crashlake.sources.tables import read_table, overwrite_folder
from crashlake.warehouse.curation import add_derived_columns

log = logging.getLogger(__name__)

# Legacy layouts: Year=1990/data.parquet/<file> and Year=1990/Month=7/<file>.
NESTED_YEAR_PATTERN = r"(?s)\A(?>.*?Year=)(\d{4})/"
YEAR_MONTH_PARTITION_PATTERN = r"(?i)(?:\A|/)year=(\d{4})/month=(\d{1,2})/[^/]*\z"
YEAR_PARTITION_PATTERN = r"(?i)(?:\A|/)year=(\d{4})/"


@dataclass(frozen=True)
class PartitionLayout:
    """A Parquet partition layout: which paths match it and how to extract their partition values."""

    name: str  # name of the target store for rewritten files
    selection: str
    numbers: str  # regex with one capture group for each of ``columns``
    columns: tuple[str, ...] = ("year",)

    def holds(self) -> Column:
        return is_parquet("file_path") & col("file_path").rlike(self.selection)

    def path_columns(self) -> dict[str, Column]:
        return {
            name: extract_number("file_path", self.numbers, group)
            for group, name in enumerate(self.columns, start=1)
        }


NESTED_LAYOUT = PartitionLayout(
    "flattened", r"(?s)\A(?=.*Year=).*data\.parquet/", NESTED_YEAR_PATTERN
)
MONTHLY_LAYOUT = PartitionLayout(
    "coarsened",
    YEAR_MONTH_PARTITION_PATTERN,
    YEAR_MONTH_PARTITION_PATTERN,
    ("year", "month"),
)
GENERIC_YEAR_LAYOUT = PartitionLayout("migrated", "", YEAR_PARTITION_PATTERN)


def write_partitioned_by_year(
    df: DataFrame, lake: Lakehouse, store_name: str
) -> DataFrame:
    """Overwrite the store with all columns of ``df``, partitioned by ``year``, and read the result back."""
    store = lake.store(store_name, df.drop("year").schema.toNullable().add("year", INT))
    store.replace_all(df)
    return store.read()


def flatten_nested_layout(archive: DataFrame, lake: Lakehouse) -> DataFrame:
    """Partition nested-layout rows by the year in their path, flagging files with no year in a manifest."""
    nested = archive.filter(NESTED_LAYOUT.holds()).withColumns(
        NESTED_LAYOUT.path_columns()
    )

    manifest_folder = lake.folder(f"{NESTED_LAYOUT.name}_files")
    manifest = overwrite_folder(
        nested.select("file_path", isnull("year").alias("skipped")).distinct(),
        manifest_folder,
    )
    n_selected, n_skipped = manifest.agg(count("*"), count_if("skipped")).first()
    log.info(
        "Selected %d files and skipped %d of them for their year; see %s",
        n_selected,
        n_skipped,
        manifest_folder,
    )

    return write_partitioned_by_year(
        nested.filter(isnotnull("year")).drop("file_path", "row_no"),
        lake,
        NESTED_LAYOUT.name,
    )


def relayout_by_year(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Rewrite the archive's ``Year=Y/data.parquet/`` files into year partitions that the catalog can register."""
    return flatten_nested_layout(
        read_table(spark, data_dir, "archive_rows"), Lakehouse.at(spark, out_dir)
    )


def merge_month_partitions(archive: DataFrame, lake: Lakehouse) -> DataFrame:
    """Rewrite monthly partitions as yearly partitions, keeping the month from the path as a column."""
    monthly = archive.filter(MONTHLY_LAYOUT.holds()).withColumns(
        MONTHLY_LAYOUT.path_columns()
    )
    written = write_partitioned_by_year(
        monthly.drop("file_path", "row_no"), lake, MONTHLY_LAYOUT.name
    )
    check_same_counts(monthly, written, ["year"])
    return written


def coarsen_month_layout(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Merge the archive's ``Year=Y/Month=M/`` partitions into year partitions and reconcile row counts."""
    return merge_month_partitions(
        read_table(spark, data_dir, "archive_rows"), Lakehouse.at(spark, out_dir)
    )


def upgrade_to_curated(typed_rows: DataFrame, lake: Lakehouse) -> DataFrame:
    """Add the derived columns to typed rows and write them partitioned by the year of the crash date."""
    store = lake.store("backfilled", CURATED)
    store.replace_all(add_derived_columns(typed_rows))
    return store.read()


def backfill_archive_columns(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Upgrade archived Parquet rows of any layout to the curated schema, partitioned by the year of the crash date."""
    archive = read_table(spark, data_dir, "archive_rows").filter(
        is_parquet("file_path")
    )
    return upgrade_to_curated(archive, Lakehouse.at(spark, out_dir))
