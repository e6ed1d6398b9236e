"""End-to-end warehouse refreshes. Stages exchange data only through storage."""

from collections.abc import Callable
from functools import partial, reduce

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import count, lit

from crashlake.concurrency import run_concurrently
from crashlake.functions.basics import known_sum
from crashlake.plans.stages import Progress, Stage
from crashlake.sources.lakehouse import Lakehouse
from crashlake.sources.tables import read_table
from crashlake.warehouse.catalog_table import curated_table
from crashlake.warehouse.curation import curated_store, store_curated
from crashlake.warehouse.landing import land_reports, read_landed_reports
from crashlake.warehouse.models import DIMENSIONS, FACT, STAGING, Model
from crashlake.warehouse.survival import survival_rate, with_survival_rate

Reader = Callable[[], DataFrame]

LAYERS_WITH_FATALITIES = ("curated", "catalog", "staging", "fact")


def _curation_stage(read_raw: Reader, lake: Lakehouse) -> Stage:
    return Stage(
        "curated", lambda: store_curated(read_raw(), lake), curated_store(lake).read
    )


def model_stages(
    read_curated: Reader, lake: Lakehouse, gathered: bool = True
) -> list[Stage]:
    def build_stage(layer: str, model: Model, read_upstream: Reader) -> Stage:
        return Stage(
            layer,
            lambda: model.write(read_upstream(), lake, gathered),
            partial(model.read, lake),
        )

    staging = build_stage("staging", STAGING, read_curated)
    dimensions = [build_stage(model.name, model, staging.read) for model in DIMENSIONS]
    return [staging, build_stage("fact", FACT, staging.read), *dimensions]


def layer_totals(stage: Stage) -> DataFrame:
    fatalities = (
        known_sum("fatalities")
        if stage.layer in LAYERS_WITH_FATALITIES
        else lit(None).cast("long")
    )
    return stage.read().agg(
        lit(stage.layer).alias("layer"),
        count("*").alias("n_rows"),
        fatalities.alias("fatalities"),
    )


def full_refresh(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Run every stage from the published reports to the star schema and return totals per layer.

    Row counts and fatalities are control totals: raw and curated must reconcile, as must the catalog
    table, staging and the fact table. The first stage failure aborts the refresh with ``StageFailed``.
    """
    lake = Lakehouse.at(spark, out_dir)
    table = curated_table(lake)
    # Count rows during the write to avoid parsing all the CSV records again afterwards.
    raw_observation = Observation()

    def write_raw() -> None:
        land_reports(
            read_table(spark, data_dir, "crash_reports").observe(
                raw_observation, count("*").alias("n_rows")
            ),
            lake,
        )

    def read_survival_rates() -> DataFrame:
        return with_survival_rate(read_table(spark, data_dir, "survival_counts"))

    raw = Stage("raw", write_raw, partial(read_landed_reports, lake))
    curated = _curation_stage(raw.read, lake)
    catalog = Stage("catalog", table.rebuild, table.read)
    staging, *marts = model_stages(catalog.read, lake)
    survival = Stage(
        "survival", partial(survival_rate, spark, data_dir), read_survival_rates
    )

    for stage in (raw, curated, catalog, staging):
        stage.run()
    run_concurrently(spark, [mart.run for mart in marts])
    survival.run()

    raw_totals = spark.sql(
        "SELECT 'raw' AS layer, :n_rows AS n_rows, NULL AS fatalities",
        args=raw_observation.get,
    )
    return reduce(
        DataFrame.unionByName,
        map(layer_totals, [curated, catalog, staging, *marts, survival]),
        raw_totals,
    )


def resumable_stages(data_dir: str, lake: Lakehouse) -> list[Stage]:
    curated = _curation_stage(
        partial(read_table, lake.spark, data_dir, "crash_reports"), lake
    )
    return [curated, *model_stages(curated.read, lake)]


def refresh_progress(lake: Lakehouse, refresh_id: str) -> Progress:
    return Progress(lake.spark, lake.folder(f"refresh_progress/{refresh_id}"))


def resumable_refresh(
    spark: SparkSession, data_dir: str, out_dir: str, refresh_id: str
) -> DataFrame:
    """Build the curated layer and the models, skipping stages completed by an earlier attempt.

    Reuse the same ``refresh_id`` to resume an interrupted run, and pass a new one, such as the date,
    for new data. Returns each layer with its row count and the attempt that completed it.
    """
    lake = Lakehouse.at(spark, out_dir)
    stages = resumable_stages(data_dir, lake)
    progress = refresh_progress(lake, refresh_id)
    progress.run_remaining(stages)
    attempt_by_layer = progress.completed()
    totals = [
        layer_totals(stage).withColumn("attempt", lit(attempt_by_layer[stage.layer]))
        for stage in stages
    ]
    return reduce(DataFrame.unionByName, totals).select("layer", "attempt", "n_rows")
