"""Year partition maintenance for all external tables, based on a bucket listing and a catalog export.

The listing is aggregated to folder level before joining, so a table root that holds most of the files
does not skew the join.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    col,
    collect_set,
    concat,
    count,
    count_if,
    isnotnull,
    isnull,
    lit,
    regexp_extract,
    row_number,
    when,
    zeroifnull,
)

from crashlake.functions.basics import known_sum
from crashlake.functions.paths import (
    folder_of,
    is_data_file,
    is_parquet,
    extract_number,
    ensure_trailing_slash,
)
from crashlake.lake.folders import TABLE_KEY, with_table_root, explode_ancestor_paths
from crashlake.operators.lookup import lookup_join
from crashlake.sources.lakehouse import Lakehouse
from crashlake.sources.tables import read_table, overwrite_folder

PARTITION_KEY = (*TABLE_KEY, "partition_year")

# Patterns for years in paths. Registration uses the first, unanchored pattern and matches lowercase only.
YEAR_VALUE_PATTERN = r"year=(\d{4})"
YEAR_DIR_NAME_PATTERN = r"(?i)\Ayear=(\d{4})\z"
ROOT_AND_YEAR_PATTERN = r"(?is)\A(|.*?/)year=([^/]*)/"


def _child_path() -> Column:
    return concat("root", "child", lit("/"))


def find_unregistered_partitions(
    objects: DataFrame, tables: DataFrame, partitions: DataFrame
) -> DataFrame:
    """Return year partitions that exist directly under a table root but are missing from ``partitions``.

    If several folders match the same year, the lexicographically smallest path is used as the ``location``.
    """
    folders = objects.select(folder_of("object_key").alias("folder")).filter(
        col("folder").contains("year=")
    )
    discovered = (
        explode_ancestor_paths(folders.distinct())
        .withColumn("partition_year", extract_number("child", YEAR_VALUE_PATTERN))
        .filter(isnotnull("partition_year"))
        .groupBy("root", "partition_year")
        .agg(F.min(_child_path()).alias("location"))
    )
    table_partitions = lookup_join(
        with_table_root(tables), discovered, ["root"]
    ).select(*PARTITION_KEY, "location")
    return table_partitions.join(partitions, list(PARTITION_KEY), "left_anti")


def register_partitions(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the partition list with unregistered year folders flagged as ``added``. Existing entries are unchanged."""
    partitions = read_table(spark, data_dir, "catalog_partitions")
    new_partitions = find_unregistered_partitions(
        read_table(spark, data_dir, "lake_objects"),
        read_table(spark, data_dir, "catalog_tables"),
        partitions,
    )
    updated = partitions.withColumn("added", lit(False)).unionByName(
        new_partitions.withColumn("added", lit(True))
    )
    return overwrite_folder(
        updated, Lakehouse.at(spark, out_dir).folder("registered_partitions")
    )


def drop_plan(partitions: DataFrame) -> DataFrame:
    """Return the years parsed from each table's partition locations, with drop order and registration status."""
    location_years = (
        partitions.withColumn(
            "year", extract_number("location", f"(?i){YEAR_VALUE_PATTERN}")
        )
        .filter(isnotnull("year"))
        .groupBy(*TABLE_KEY, "year")
        .agg(count("*").alias("n_locations"))
    )
    registered = partitions.select(
        *TABLE_KEY, col("partition_year").alias("year"), lit(True).alias("found")
    )
    # The window partition is bounded: a table has at most 10,000 four-digit years.
    drop_order = row_number().over(Window.partitionBy(*TABLE_KEY).orderBy("year"))
    return location_years.join(registered, [*TABLE_KEY, "year"], "left").select(
        *TABLE_KEY,
        "year",
        "n_locations",
        drop_order.alias("drop_order"),
        isnotnull("found").alias("registered"),
    )


def plan_partition_drops(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the partition drops needed to empty each table, based on its locations, and flag those that would fail."""
    return drop_plan(read_table(spark, data_dir, "catalog_partitions"))


def build_partition_inventory(objects: DataFrame) -> DataFrame:
    """Aggregate data file statistics by the path prefix before the first year folder and its raw year value."""
    data_files = objects.filter(
        is_data_file("object_key") & col("object_key").rlike(ROOT_AND_YEAR_PATTERN)
    )
    return data_files.groupBy(
        regexp_extract("object_key", ROOT_AND_YEAR_PATTERN, 1).alias("root"),
        regexp_extract("object_key", ROOT_AND_YEAR_PATTERN, 2).alias("year_text"),
    ).agg(
        count("*").alias("n_files"),
        F.sum("size_bytes").alias("total_bytes"),
        known_sum("num_rows").alias("n_rows"),
        count_if(isnull("num_rows")).alias("n_unreadable"),
        F.max("modified_at").alias("last_modified"),
    )


def partition_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the year partitions in storage, including malformed years, with file, byte and row counts."""
    return build_partition_inventory(read_table(spark, data_dir, "lake_objects"))


def reconcile(
    objects: DataFrame, tables: DataFrame, partitions: DataFrame
) -> DataFrame:
    """Return the file count and status of every year partition found in storage or in the catalog.

    A partition is "missing" if its data is not registered, "stale" if it is registered but has no data,
    and "misdirected" if its registered location is not the year's folder.
    """
    folders = (
        objects.filter(is_parquet("object_key"))
        .groupBy(folder_of("object_key").alias("folder"))
        .count()
    )
    stored = (
        explode_ancestor_paths(folders)
        .withColumn("year", extract_number("child", YEAR_DIR_NAME_PATTERN))
        .filter(isnotnull("year"))
        .groupBy("root", "year")
        # The collected set is bounded because "year" has only 16 case variants.
        .agg(F.sum("count").alias("n_files"), collect_set(_child_path()).alias("paths"))
    )
    registered = partitions.withColumnRenamed("partition_year", "year")
    joined = lookup_join(with_table_root(tables), stored, ["root"]).join(
        registered, [*TABLE_KEY, "year"], "full"
    )
    status = (
        when(isnull("location"), "missing")
        .when(isnull("paths"), "stale")
        .when(array_contains("paths", ensure_trailing_slash("location")), "ok")
        .otherwise("misdirected")
    )
    return joined.select(
        *TABLE_KEY,
        "year",
        zeroifnull("n_files").alias("n_files"),
        status.alias("status"),
    )


def reconcile_partitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare storage with the catalog to find missing, stale and misdirected partitions."""
    return reconcile(
        read_table(spark, data_dir, "lake_objects"),
        read_table(spark, data_dir, "catalog_tables"),
        read_table(spark, data_dir, "catalog_partitions"),
    )
