"""Audit archived files before they are used or decommissioned."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat_ws,
    count,
    count_if,
    isnotnull,
    isnull,
    lit,
    month,
    substring,
    when,
    xxhash64,
    year,
)

from crashlake.functions.basics import row_hash
from crashlake.functions.paths import folder_of, extract_number
from crashlake.lake.layouts import YEAR_PARTITION_PATTERN
from crashlake.operators.lookup import lookup_join
from crashlake.operators.top import top_n_per_group
from crashlake.schemas import TYPED_COLUMNS
from crashlake.scratch import pin
from crashlake.sources.tables import read_table
from crashlake.warehouse.curation import curate

log = logging.getLogger(__name__)

MONTH_PARTITION_PATTERN = r"(?i)(?:\A|/)month=(\d{1,2})/"

# A file's fingerprint sums a 64-bit hash of each half of every row's digest.
HASH_SUBSTRING_RANGES = ((1, 32), (33, 32))


def file_previews(archive: DataFrame, n_rows: int = 5) -> DataFrame:
    """Return the first ``n_rows`` rows of each file along with the file's total row count."""
    row_counts = archive.groupBy("file_path").agg(count("*").alias("file_rows"))
    return (
        top_n_per_group(archive, ["file_path"], ["row_no"], n_rows)
        .drop("position")
        .join(row_counts, "file_path")
    )


def preview_stored_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Show the first five rows and the row count of every stored file."""
    archive = read_table(spark, data_dir, "archive_rows")
    log.info("Stored columns: %s", ", ".join(archive.columns))
    return file_previews(archive)


def find_mispartitioned_rows(archive: DataFrame) -> DataFrame:
    """Return rows whose date does not match their partition path, with the first ``problem`` that applies."""
    with_partition_values = archive.select(
        "file_path",
        "row_no",
        "crash_date",
        extract_number("file_path", YEAR_PARTITION_PATTERN).alias("path_year"),
        extract_number("file_path", MONTH_PARTITION_PATTERN).alias("path_month"),
    )
    problem = (
        when(isnull("crash_date") & isnotnull("path_year"), "undated")
        .when(isnotnull("crash_date") & isnull("path_year"), "unfiled")
        .when(year("crash_date") != col("path_year"), "wrong_year")
        .when(month("crash_date") != col("path_month"), "wrong_month")
    )
    return with_partition_values.withColumn("problem", problem).filter(
        isnotnull("problem")
    )


def misplaced_archive_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find rows stored in the wrong partition for their date, which partition filters would mishandle."""
    return find_mispartitioned_rows(read_table(spark, data_dir, "archive_rows"))


def find_duplicate_files(archive: DataFrame) -> DataFrame:
    """Return files with the same rows, in any order, as a file in the same folder whose path sorts earlier.

    Sums of row hashes are order-independent, reflect duplicate rows and allow partial aggregation
    before the shuffle, so a file's rows never need to be co-located.
    """
    row_hashes = archive.select("file_path", row_hash(*TYPED_COLUMNS).alias("digest"))
    hash_sums = [
        F.sum(xxhash64(substring("digest", *span)).cast("decimal(28, 0)"))
        for span in HASH_SUBSTRING_RANGES
    ]
    files = pin(
        row_hashes.groupBy("file_path")
        .agg(
            count("*").alias("n_rows"), concat_ws(",", *hash_sums).alias("fingerprint")
        )
        .withColumn("folder", folder_of("file_path"))
    )
    dedup_keys = ["folder", "n_rows", "fingerprint"]
    canonical_files = files.groupBy(dedup_keys).agg(
        F.min("file_path").alias("kept_path")
    )
    duplicates = lookup_join(files, canonical_files, dedup_keys).filter(
        col("file_path") != col("kept_path")
    )
    return duplicates.select("file_path", "kept_path", "n_rows")


def rerun_duplicate_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate files created by rerunning a rewrite, with the file to keep for each."""
    return find_duplicate_files(read_table(spark, data_dir, "archive_rows"))


def find_extra_records(archive: DataFrame, curated: DataFrame) -> DataFrame:
    """Return records that occur more often in ``archive`` than in ``curated``, using a single shuffle."""
    combined = archive.select(*TYPED_COLUMNS, lit(True).alias("archived")).unionByName(
        curated.select(*TYPED_COLUMNS, lit(False).alias("archived"))
    )
    counts = combined.groupBy(*TYPED_COLUMNS).agg(
        count_if("archived").alias("n_archive"),
        count_if(~col("archived")).alias("n_current"),
    )
    return counts.filter(col("n_archive") > col("n_current"))


def archive_only_crashes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the records that would be lost if the archive were replaced by the current reports."""
    curated = curate(read_table(spark, data_dir, "crash_reports"))
    return find_extra_records(read_table(spark, data_dir, "archive_rows"), curated)
