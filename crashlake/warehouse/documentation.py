"""Generate the warehouse data dictionary from the catalog."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, count, inline, lit, struct

from crashlake.sources.lakehouse import Lakehouse
from crashlake.sources.tables import read_table
from crashlake.warehouse.curation import curate
from crashlake.warehouse.models import MARTS, STAGING, Model, build_models


def describe_model(model: Model, lake: Lakehouse) -> DataFrame:
    """Profile a model's table in a single scan, returning one row per column.

    ``documented`` indicates whether the column is in the model's ``documented_columns``, which exposes
    undocumented renames. It is null if the model has no such list.
    """
    table = lake.table(model.name)
    description = lake.spark.catalog.getTable(lake.table_name(model.name)).description
    documented = model.documented_columns
    entries = [
        struct(
            lit(position).alias("position"),
            lit(field.name).alias("column_name"),
            lit(field.dataType.simpleString()).alias("data_type"),
            count(field.name).alias("n_filled"),
            lit(None if documented is None else field.name in documented)
            .cast("boolean")
            .alias("documented"),
        )
        for position, field in enumerate(table.schema, start=1)
    ]
    return table.agg(array(entries).alias("entries")).select(
        lit(model.name).alias("model"),
        inline("entries"),
        lit(description).alias("description"),
    )


def describe_models(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Build the five models and list their columns, data types, non-null counts and catalog descriptions."""
    lake = Lakehouse.at(spark, out_dir)
    build_models(
        curate(read_table(spark, data_dir, "crash_reports")), lake, gathered=False
    )
    return reduce(
        DataFrame.unionByName,
        [describe_model(model, lake) for model in (STAGING, *MARTS)],
    )
