"""Consolidate the published dataset, the deliveries and the archive into a master table of crashes."""

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    isnotnull,
    isnull,
    lit,
    when,
    year,
)

from crashlake.functions.basics import known_sum
from crashlake.functions.derived import classify_severity
from crashlake.functions.paths import is_parquet
from crashlake.operators.controls import CountMismatch
from crashlake.schemas import COUNT_COLUMNS, TYPED_COLUMNS
from crashlake.scratch import pin
from crashlake.sources.lakehouse import Lakehouse
from crashlake.sources.tables import read_table, overwrite_folder
from crashlake.warehouse.curation import curate
from crashlake.warehouse.deliveries import curate_deliveries

# Ordered by priority, most trusted first.
SOURCES = ("published", "landed", "archive")
CRASH_KEY = ("crash_date", "location", "operator", "type")


def _counts_by_source() -> list[Column]:
    return [
        count_if(col("source") == source).alias(f"n_{source}") for source in SOURCES
    ]


def build_master_records(records: DataFrame) -> DataFrame:
    """Deduplicate typed records with a ``source`` column into one row per crash, using map-side partial aggregation.

    Each count is the maximum from the highest-priority source with a non-null value. A crash is ``disputed``
    if any count column has conflicting non-null values.
    """

    def resolve_count(count_col: str) -> Column:
        return coalesce(
            *[
                F.max(when(col("source") == source, col(count_col)))
                for source in SOURCES
            ]
        ).alias(count_col)

    disputed = reduce(
        or_,
        [~F.min(count_col).eqNullSafe(F.max(count_col)) for count_col in COUNT_COLUMNS],
    ).alias("disputed")
    crashes = records.groupBy(*CRASH_KEY).agg(
        *map(resolve_count, COUNT_COLUMNS), *_counts_by_source(), disputed
    )
    return crashes.select(
        *TYPED_COLUMNS,
        classify_severity("fatalities", "aboard").alias("crash_severity"),
        year("crash_date").alias("year"),
        coalesce(*[when(col(f"n_{source}") > 0, source) for source in SOURCES]).alias(
            "source"
        ),
        *[f"n_{source}" for source in SOURCES],
        "disputed",
    )


def reconcile_source_counts(
    source_rows: DataFrame, master: DataFrame, undated: DataFrame
) -> None:
    """Raise ``CountMismatch`` unless the per-source counts in ``master`` and ``undated`` add up to ``source_rows``."""
    source_counts = source_rows.agg(*_counts_by_source())
    output_counts = master.select(source_counts.columns).unionByName(
        undated.agg(*_counts_by_source())
    )
    actual = output_counts.agg(*map(known_sum, source_counts.columns)).first()
    expected = source_counts.first()
    if tuple(actual) != tuple(expected):
        raise CountMismatch(
            f"The master table accounts for {tuple(actual)} of the source rows {expected.asDict()}"
        )


def consolidate_crash_sources(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Merge all three sources into a master table partitioned by year, filling null counts and flagging conflicts."""
    lake = Lakehouse.at(spark, out_dir)
    tables = (
        curate(read_table(spark, data_dir, "crash_reports")),
        curate_deliveries(read_table(spark, data_dir, "landed_files")),
        read_table(spark, data_dir, "archive_rows").filter(is_parquet("file_path")),
    )
    labelled = [
        table.select(*TYPED_COLUMNS, lit(source).alias("source"))
        for source, table in zip(SOURCES, tables)
    ]
    source_rows = pin(reduce(DataFrame.unionByName, labelled))

    master = build_master_records(source_rows.filter(isnotnull("crash_date")))
    store = lake.store(
        "master_crashes", master.drop("year").schema.toNullable().add("year", "integer")
    )
    store.replace_all(master)
    undated = overwrite_folder(
        source_rows.filter(isnull("crash_date")), lake.folder("master_undated")
    )
    reconcile_source_counts(source_rows, store.read(), undated)
    return store.read().select(master.columns)
