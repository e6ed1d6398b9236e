"""Audit a live table's catalog metadata against its files in storage."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    count,
    count_if,
    isnull,
    lit,
    lower,
    sort_array,
    substr,
    transform,
)

from crashlake.functions.paths import extract_number
from crashlake.lake.partitions import reconcile
from crashlake.scratch import pin
from crashlake.sources.catalog import ExternalTable
from crashlake.sources.stored_files import list_objects

TOP_LEVEL_YEAR_PATTERN = r"(?i)\A/year=(\d{4})/"


def _normalize_columns(schema_col: str) -> Column:
    return sort_array(
        transform(schema_col, lambda field: array(lower(field["name"]), field["dtype"]))
    )


def audit_table(table: ExternalTable) -> DataFrame:
    """Report the status, size and schema drift of each stored or registered year partition.

    Schema drift is a missing, extra or retyped column, ignoring case and column order. Files outside a four-digit
    year folder are not visible in the table and are reported in one row with a null year and status "no_year".
    Only file footers are read, so the audit is cheap enough to run after every refresh.
    """
    objects = pin(list_objects(table.store.spark, table.store.root))
    catalog_entry, partitions = table.export()
    relative_path = substr("object_key", lit(len(table.store.root) + 1))
    metrics = {
        "n_files": count("*"),
        "total_bytes": F.sum("size_bytes"),
        "n_rows": F.sum("num_rows"),
        "n_drifted_files": count_if(
            _normalize_columns("file_schema") != _normalize_columns("declared_schema")
        ),
        "n_unreadable_files": count_if(isnull("file_schema")),
    }
    file_stats = (
        objects.withColumn(
            "declared_schema", catalog_entry.select("declared_schema").scalar()
        )
        .groupBy(extract_number(relative_path, TOP_LEVEL_YEAR_PATTERN).alias("year"))
        .agg(*[metric.alias(name) for name, metric in metrics.items()])
    )
    report = (
        reconcile(objects, catalog_entry, partitions)
        .select("year", "status")
        .join(file_stats, "year", "full")
    )
    return report.fillna({"status": "no_year", **dict.fromkeys(metrics, 0)})
