"""The external table that exposes the curated layer to SQL users and downstream models."""

import logging
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, when, zeroifnull

from crashlake.functions.basics import known_sum
from crashlake.operators.lookup import lookup_join
from crashlake.scratch import pin
from crashlake.sources.catalog import ExternalTable
from crashlake.sources.lakehouse import Lakehouse
from crashlake.sources.tables import read_table
from crashlake.warehouse.curation import curated_store, store_curated
from crashlake.warehouse.models import (
    FACT,
    MARTS,
    STAGING,
    Model,
    build_models_from_table,
)

log = logging.getLogger(__name__)


def curated_table(lake: Lakehouse) -> ExternalTable:
    return lake.external_table("curated_crashes", curated_store(lake))


def publish_reports(data_dir: str, lake: Lakehouse) -> ExternalTable:
    """Curate the published reports and rebuild the external table over them."""
    store_curated(read_table(lake.spark, data_dir, "crash_reports"), lake)
    table = curated_table(lake)
    table.rebuild()
    return table


def rebuild_catalog_table(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Curate the reports, recreate the external table, and return its totals by year."""
    table = publish_reports(data_dir, Lakehouse.at(spark, out_dir))
    return (
        table.read()
        .groupBy("year")
        .agg(
            count("*").alias("n_rows"),
            F.sum("aboard").alias("aboard"),
            F.sum("fatalities").alias("fatalities"),
            F.min("crash_date").alias("first_date"),
            F.max("crash_date").alias("last_date"),
        )
    )


def reset_partitions(table: ExternalTable) -> DataFrame:
    """Drop all partitions of ``table`` and re-register them from storage.

    Returns row counts for each initially registered year: before the drop, after it, in the data files
    and after re-registration. Each count is materialized immediately because the table changes between steps.
    """

    def count_rows_by_year(df: DataFrame, count_col: str) -> DataFrame:
        return pin(df.groupBy("year").agg(count("*").alias(count_col)))

    summary = count_rows_by_year(table.read(), "rows_before")
    years = table.registered_years()
    log.info("Dropping %d partitions of %s", len(years), table.name)
    table.drop_years(years)
    step_counts = [
        count_rows_by_year(table.read(), "rows_after_drop"),
        count_rows_by_year(table.store.read(), "rows_in_files"),
    ]
    table.register_stored_years()
    step_counts.append(count_rows_by_year(table.read(), "rows_restored"))

    for counts in step_counts:
        summary = summary.join(counts, "year", "left")
    return summary.fillna(0, ["rows_after_drop", "rows_in_files", "rows_restored"])


def drop_table_partitions(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Drop and restore every partition of the curated table, showing that the data files are unaffected."""
    return reset_partitions(publish_reports(data_dir, Lakehouse.at(spark, out_dir)))


def _model_totals(lake: Lakehouse) -> DataFrame:
    """Return each stored model's row and fatality counts, grouped by year if it has a year column."""

    def aggregate_model(model: Model) -> DataFrame:
        df = model.read(lake)
        fatality_aggs = (
            [known_sum("fatalities").alias("fatalities")]
            if "fatalities" in df.columns
            else []
        )
        by_year = df.groupBy([name for name in df.columns if name == "year"])
        return by_year.agg(
            lit(model.name).alias("model"), count("*").alias("n_rows"), *fatality_aggs
        )

    return pin(
        reduce(
            partial(DataFrame.unionByName, allowMissingColumns=True),
            map(aggregate_model, (STAGING, *MARTS)),
        )
    )


def build_models_from_catalog(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    withdrawn_years: str = "1981,2009",
) -> DataFrame:
    """Drop year partitions from the catalog table, rebuild the models, and return counts before and after.

    ``withdrawn_years`` is a comma-separated list. Data files are retained, and unregistered years are ignored.
    """
    lake = Lakehouse.at(spark, out_dir)
    table = publish_reports(data_dir, lake)
    build_models_from_table(table.name, lake)
    counts_before = _model_totals(lake).select(
        "model", "year", col("n_rows").alias("rows_before")
    )
    table.drop_years(
        {int(year) for year in withdrawn_years.split(",") if year}
        & set(table.registered_years())
    )
    build_models_from_table(table.name, lake)
    fatalities = when(
        col("model").isin(STAGING.name, FACT.name), zeroifnull("fatalities")
    )
    return lookup_join(
        counts_before, _model_totals(lake), ["model", "year"], "left"
    ).select(
        *counts_before.columns,
        zeroifnull("n_rows").alias("rows_after"),
        fatalities.alias("fatalities_after")
    )
