"""Star schema variant that replaces the fact table's long, repeated strings with surrogate keys."""

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, dayofmonth, month, year

from crashlake.concurrency import run_concurrently
from crashlake.operators.lookup import skew_aware_join
from crashlake.operators.surrogate_keys import with_surrogate_key
from crashlake.scratch import pin
from crashlake.sources.lakehouse import Lakehouse
from crashlake.warehouse.curation import read_crashes
from crashlake.warehouse.models import (
    OUTCOME_COLUMNS,
    aircraft_members,
    date_members,
    operator_members,
)

# Maps each foreign key in the fact table to its dimension table.
KEYS = {
    "date_key": "keyed_date",
    "aircraft_key": "keyed_aircraft",
    "operator_key": "keyed_operator",
}


def date_key(date_col: str) -> Column:
    """Encode a date as a yyyymmdd integer, so the fact table can derive the key without a join."""
    return (
        year(date_col) * 10_000 + month(date_col) * 100 + dayofmonth(date_col)
    ).cast("long")


def write_keyed_star(crashes: DataFrame, lake: Lakehouse) -> None:
    """Write the three keyed dimensions and a fact table of keys and measures. Unknown members get a null key."""
    attributes = (
        "crash_date",
        "location",
        "country",
        "operator",
        col("type").alias("aircraft_type_full"),
    )
    staged = pin(crashes.select("report_id", *attributes, *OUTCOME_COLUMNS))

    def write_dimension(members: DataFrame, key: str, description: str) -> DataFrame:
        return lake.replace_table(
            KEYS[key], with_surrogate_key(members, key), f"{description}, by {key}"
        )

    dates = date_members(staged).withColumn("date_key", date_key("date"))
    writes = [
        partial(
            lake.replace_table,
            KEYS["date_key"],
            dates,
            "Days with a crash, by date_key",
        ),
        partial(
            write_dimension, aircraft_members(staged), "aircraft_key", "Aircraft types"
        ),
        partial(
            write_dimension,
            operator_members(staged),
            "operator_key",
            "Operators and countries",
        ),
    ]
    _, aircraft, operators = run_concurrently(lake.spark, writes)

    facts = staged.withColumns(
        {"date_key": date_key("crash_date"), "full_type": col("aircraft_type_full")}
    )
    dimensions = [(aircraft, ["full_type"]), (operators, ["country", "operator"])]
    keyed = skew_aware_join(facts, *dimensions, spread_by="report_id", how="left")
    lake.replace_table(
        "keyed_fact",
        keyed.select("report_id", *KEYS, *OUTCOME_COLUMNS),
        "Crashes as keys and measures",
    )


def read_keyed_star(lake: Lakehouse) -> DataFrame:
    """Read the fact table and join it to its dimensions."""
    dimensions = [(lake.table(name), [key]) for key, name in KEYS.items()]
    joined = skew_aware_join(
        lake.table("keyed_fact"), *dimensions, spread_by="report_id", how="left"
    )
    return joined.withColumnsRenamed(
        {"date": "crash_date", "full_type": "aircraft_type"}
    )


def keyed_fact(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write all crashes with surrogate keys and return them with their dimension attributes."""
    lake = Lakehouse.at(spark, out_dir)
    write_keyed_star(read_crashes(spark, data_dir), lake)
    attributes = ("crash_date", "aircraft_type", "country", "operator")
    return read_keyed_star(lake).select("report_id", *KEYS, "fatalities", *attributes)
