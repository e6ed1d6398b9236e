"""Inspect physical file schemas and detect drift from the declared table schemas."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    get,
    isnotnull,
    isnull,
    lower,
    map_from_arrays,
    map_zip_with,
    posexplode_outer,
    sort_array,
    struct,
    transform,
    when,
)

from crashlake.functions.paths import folder_of, is_parquet
from crashlake.lake.folders import TABLE_KEY, with_table_root, explode_ancestor_paths
from crashlake.operators.lookup import lookup_join
from crashlake.operators.top import top_n_per_group
from crashlake.sources.tables import read_table


def get_first_file_columns(objects: DataFrame) -> DataFrame:
    """Return the columns of each folder's first Parquet file, or one row of nulls if its footer lists none."""
    files = objects.filter(is_parquet("object_key")).withColumn(
        "folder", folder_of("object_key")
    )
    first_files = top_n_per_group(files, ["folder"], ["object_key"], 1)
    return first_files.select(
        "folder", "object_key", posexplode_outer("file_schema").alias("index", "column")
    ).select(
        "folder",
        "object_key",
        (col("index") + 1).alias("position"),
        col("column.name").alias("column_name"),
        col("column.dtype").alias("data_type"),
    )


def first_file_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the column names and types of the first data file in every folder of the lake."""
    return get_first_file_columns(read_table(spark, data_dir, "lake_objects"))


def _with_type_map(df: DataFrame, schema_col: str, output_col: str) -> DataFrame:
    """Add a lowercase map of column name to type, skipping incomplete entries and keeping the first per name."""

    def normalize_field(column: Column, position: Column) -> Column:
        return struct(
            lower(column["name"]).alias("name"),
            position,
            lower(column["dtype"]).alias("dtype"),
        )

    def is_first_occurrence(column: Column, index: Column) -> Column:
        return ~column["name"].eqNullSafe(get(output_col, index - 1)["name"])

    valid_fields = F.filter(
        schema_col,
        lambda column: column["name"].isNotNull() & column["dtype"].isNotNull(),
    )
    return (
        df.withColumn(output_col, sort_array(transform(valid_fields, normalize_field)))
        .withColumn(output_col, F.filter(output_col, is_first_occurrence))
        .withColumn(
            output_col, map_from_arrays(f"{output_col}.name", f"{output_col}.dtype")
        )
    )


def _pair_types(_column_name: Column, stored: Column, declared: Column) -> Column:
    return struct(stored.alias("file_type"), declared.alias("declared_type"))


def detect_schema_drift(objects: DataFrame, tables: DataFrame) -> DataFrame:
    """Find missing columns, extra columns and type mismatches in each table's files, ignoring case and order.

    There are few distinct file schemas, so each is compared once per table instead of once per file.
    """
    aggregates = (
        F.sum("n_files").alias("n_files"),
        F.min("first_key").alias("first_key"),
    )
    folder_schemas = (
        objects.filter(isnotnull("file_schema"))
        .groupBy(folder_of("object_key").alias("folder"), "file_schema")
        .agg(count("*").alias("n_files"), F.min("object_key").alias("first_key"))
    )
    table_roots = _with_type_map(with_table_root(tables), "declared_schema", "declared")
    table_folders = lookup_join(
        explode_ancestor_paths(folder_schemas),
        table_roots.select("root"),
        ["root"],
        "left_semi",
    )
    root_schemas = _with_type_map(
        table_folders.groupBy("root", "file_schema").agg(*aggregates),
        "file_schema",
        "stored",
    )
    type_pairs = explode(map_zip_with("stored", "declared", _pair_types)).alias(
        "column_name", "types"
    )
    mismatches = (
        lookup_join(root_schemas, table_roots, ["root"])
        .select(*TABLE_KEY, "n_files", "first_key", type_pairs)
        .select("*", "types.*")
        .filter(~col("file_type").eqNullSafe(col("declared_type")))
    )
    issue = (
        when(isnull("file_type"), "missing")
        .when(isnull("declared_type"), "extra")
        .otherwise("retyped")
    )
    return mismatches.groupBy(
        *TABLE_KEY, "column_name", "file_type", "declared_type", issue.alias("issue")
    ).agg(*aggregates)


def column_contract_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report differences between file schemas and their table's declared schema, with an example file."""
    objects = read_table(spark, data_dir, "lake_objects")
    return detect_schema_drift(objects, read_table(spark, data_dir, "catalog_tables"))
