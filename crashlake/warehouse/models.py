"""The star schema: a staging table, the crash fact table and its three dimensions.

The staging and fact tables are projections, written without a shuffle. Rows from the curated store are already
clustered by year, so their fact table is partitioned by year to allow partition pruning. A fact table built
directly from the reports is unpartitioned, since every task would otherwise write a small file for every year.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, dayofmonth, isnotnull, month, year

from crashlake.concurrency import run_concurrently
from crashlake.functions.derived import country_of, maker_of
from crashlake.schemas import CURATED
from crashlake.sources.lakehouse import Lakehouse
from crashlake.sources.tables import read_table
from crashlake.warehouse.curation import curate, curated_store, store_curated

OUTCOME_COLUMNS = (
    "aboard",
    "fatalities",
    "ground",
    "survivors",
    "is_fatal",
    "crash_severity",
)


def staging_rows(curated: DataFrame, min_year: int | None = None) -> DataFrame:
    """Select records with a year, from ``min_year`` on if given. Recompute the maker, as the stored one is untrusted."""
    in_range = col("year").isNotNull() if min_year is None else col("year") >= min_year
    aircraft_cols = [
        col("type").alias("aircraft_type_full"),
        maker_of("type").alias("aircraft_maker"),
    ]
    return curated.filter(in_range).select(
        "crash_date", "location", "operator", *aircraft_cols, *OUTCOME_COLUMNS, "year"
    )


def fact_rows(staging: DataFrame) -> DataFrame:
    return staging.select(
        "crash_date",
        "location",
        country_of("location").alias("country"),
        "operator",
        col("aircraft_type_full").alias("aircraft_type"),
        *OUTCOME_COLUMNS,
        "year",
    )


def aircraft_members(staging: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    non_null = staging.filter(isnotnull("aircraft_type_full"))
    types = non_null.select(
        col("aircraft_type_full").alias("full_type"), *keep
    ).distinct()
    return types.withColumns(
        {"aircraft_maker": maker_of("full_type"), "model_prefix": maker_of("full_type")}
    )


def operator_members(staging: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Build the operator dimension at (country, operator) grain. A null country gets its own row."""
    non_null = staging.filter(isnotnull("operator"))
    return non_null.select(
        country_of("location").alias("country"), "operator", *keep
    ).distinct()


def date_members(staging: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    dates = (
        staging.select(col("crash_date").alias("date"), *keep)
        .filter(isnotnull("date"))
        .distinct()
    )
    return dates.withColumns(
        {"year": year("date"), "month": month("date"), "day": dayofmonth("date")}
    )


@dataclass(frozen=True)
class Model:
    """A warehouse table that is fully rebuilt from its upstream layer."""

    name: str
    description: str
    build: Callable[..., DataFrame]
    documented_columns: tuple[str, ...] | None = None
    read_by_year: bool = False

    def write(
        self, upstream: DataFrame, lake: Lakehouse, gathered: bool = False, **options
    ) -> DataFrame:
        """Overwrite the table, partitioning by year if ``read_by_year`` and ``gathered`` (input clustered by year)."""
        df = self.build(upstream, **options)
        return lake.replace_table(
            self.name, df, self.description, by_year=self.read_by_year and gathered
        )

    def read(self, lake: Lakehouse) -> DataFrame:
        return lake.stored_table(self.name)


STAGING = Model(
    "stage_crashes",
    "Curated crash records that have a year",
    staging_rows,
    tuple(CURATED.names),
)
FACT = Model(
    "fact_crashes",
    "One row per reported crash, with its country and head counts",
    fact_rows,
    read_by_year=True,
)
DIM_AIRCRAFT = Model(
    "dim_aircraft", "Every aircraft type that crashed, with its maker", aircraft_members
)
DIM_OPERATOR = Model(
    "dim_operator",
    "Every operator with each country that it crashed in",
    operator_members,
)
DIM_DATE = Model(
    "dim_date", "Every day with a crash, split into year, month and day", date_members
)

DIMENSIONS = (DIM_AIRCRAFT, DIM_OPERATOR, DIM_DATE)
MARTS = (FACT, *DIMENSIONS)


class Star(NamedTuple):
    """The stored fact and dimension tables, for checks and analyses that join them."""

    fact: DataFrame
    aircraft: DataFrame
    operators: DataFrame
    dates: DataFrame


def build_star(staging: DataFrame, lake: Lakehouse, gathered: bool = False) -> Star:
    """Write the fact and dimension tables. They are independent, so their jobs run concurrently."""
    return Star(
        *run_concurrently(
            lake.spark, [partial(mart.write, staging, lake, gathered) for mart in MARTS]
        )
    )


def build_models(
    curated: DataFrame,
    lake: Lakehouse,
    min_year: int | None = None,
    gathered: bool = True,
) -> Star:
    """Write staging, then the fact and dimension tables. Set ``gathered`` for input read from year partitions."""
    return build_star(STAGING.write(curated, lake, min_year=min_year), lake, gathered)


def build_models_from_table(
    source_table: str, lake: Lakehouse, min_year: int | None = None
) -> Star:
    """Rebuild all five models from a curated catalog table. Only its registered year partitions are read."""
    return build_models(lake.spark.table(source_table), lake, min_year)


def read_staging_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build staging rows directly from the published reports, for jobs that need no materialized layer."""
    return staging_rows(curate(read_table(spark, data_dir, "crash_reports")))


def stage_crashes(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Curate the reports and rebuild the staging table from the curated year partitions."""
    lake = Lakehouse.at(spark, out_dir)
    store_curated(read_table(spark, data_dir, "crash_reports"), lake)
    return STAGING.write(curated_store(lake).read(), lake)


def fact_crashes(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Rebuild the fact table: one row per dated report, including duplicates, with the country of its location."""
    return FACT.write(read_staging_rows(spark, data_dir), Lakehouse.at(spark, out_dir))


def dim_aircraft(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Rebuild the aircraft dimension: one row per distinct aircraft type, with its maker."""
    return DIM_AIRCRAFT.write(
        read_staging_rows(spark, data_dir), Lakehouse.at(spark, out_dir)
    )


def dim_operator(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Rebuild the operator dimension: one row per distinct pair of crash country and operator."""
    return DIM_OPERATOR.write(
        read_staging_rows(spark, data_dir), Lakehouse.at(spark, out_dir)
    )


def dim_date(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Rebuild the date dimension: one row per distinct crash date, with its calendar fields."""
    return DIM_DATE.write(
        read_staging_rows(spark, data_dir), Lakehouse.at(spark, out_dir)
    )


def build_models_since_year(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    min_year: int | None = 2008,
) -> DataFrame:
    """Rebuild all five models from ``min_year`` on and return the fact table. Earlier partitions are pruned."""
    lake = Lakehouse.at(spark, out_dir)
    store_curated(read_table(spark, data_dir, "crash_reports"), lake)
    return build_models(curated_store(lake).read(), lake, min_year).fact
