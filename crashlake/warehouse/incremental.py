"""Incremental refresh of the star schema by year, for when a full rebuild is too expensive.

The fact table is partitioned by year. Dimensions cannot be, since a member is retained while any year references it.
Each member therefore tracks its ``years``, and a refresh updates those arrays from the changed years only.
"""

import logging
from collections.abc import Collection
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    array_except,
    collect_list,
    flatten,
    isnotnull,
    lit,
    size,
    sort_array,
)

from crashlake.concurrency import run_concurrently
from crashlake.scratch import pin
from crashlake.sources.filesystem import exists, make_folder
from crashlake.sources.lakehouse import Lakehouse
from crashlake.sources.partitioned import PartitionedStore
from crashlake.sources.tables import read_if_present, overwrite_folder
from crashlake.warehouse.models import (
    DIMENSIONS,
    FACT,
    Model,
    Star,
    fact_rows,
    staging_rows,
)

log = logging.getLogger(__name__)


def _yearly_table_name(model: Model) -> str:
    """Return a separate table name, so a fully rebuilt star schema in the same lakehouse stays consistent."""
    return f"yearly_{model.name}"


def _update_members(
    dimension: Model, staging: DataFrame, stale: Collection[int], lake: Lakehouse
) -> None:
    """Remove the ``stale`` years from all members, then add them to the members in ``staging``. Idempotent."""
    member_years = dimension.build(
        staging.withColumn("years", array("year")), keep=["years"]
    )
    if lake.editions(_yearly_table_name(dimension)).history():
        unchanged_years = array_except("years", lit(sorted(stale)).cast("array<int>"))
        member_years = member_years.unionByName(
            lake.stored_table(_yearly_table_name(dimension)).withColumn(
                "years", unchanged_years
            )
        )
    years = sort_array(flatten(collect_list("years"))).alias("years")
    members = (
        member_years.filter(size("years") > 0)
        .groupBy(member_years.drop("years").columns)
        .agg(years)
    )
    lake.replace_table(_yearly_table_name(dimension), members, dimension.description)


def refresh_star(curated: PartitionedStore, lake: Lakehouse) -> Star:
    """Refresh the star schema from ``curated``, reading only the year partitions whose files have changed.

    The first run builds every year, and a run that finds no changes writes nothing. Partition versions are
    committed last, so the next run redoes the work of a failed one.
    """
    versions_folder = lake.folder("yearly_versions")
    versions = pin(curated.versions().filter(isnotnull("year")))
    processed_versions = read_if_present(lake.spark, versions_folder, versions.schema)
    stale = curated.partitions_of(
        versions.exceptAll(processed_versions).unionByName(
            processed_versions.exceptAll(versions)
        )
    )
    log.info("Rebuilding %d years of the star from %s", len(stale), curated.root)

    staging = staging_rows(curated.read_partitions(stale))
    fact = lake.store(_yearly_table_name(FACT), fact_rows(staging).schema.toNullable())

    def update_fact() -> None:
        make_folder(lake.spark, fact.root)
        fact.replace_partitions(stale, fact_rows(staging))
        lake.external_table(_yearly_table_name(FACT), fact).rebuild()

    if stale or not exists(lake.spark, versions_folder):
        dimension_updates = [
            partial(_update_members, dimension, staging, stale, lake)
            for dimension in DIMENSIONS
        ]
        run_concurrently(lake.spark, [update_fact, *dimension_updates])
        overwrite_folder(versions, versions_folder)
    return Star(
        fact.read(),
        *[
            lake.stored_table(_yearly_table_name(dimension)).drop("years")
            for dimension in DIMENSIONS
        ],
    )
