"""List orphan objects that no table references, for manual review. Nothing is deleted or unregistered."""

import logging
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    isnotnull,
    left,
    length,
    lit,
    substring_index,
    unix_micros,
    when,
)

from crashlake.functions.paths import folder_of, ensure_trailing_slash
from crashlake.lake.folders import explode_ancestor_paths
from crashlake.operators.lookup import skew_aware_join
from crashlake.scratch import pin
from crashlake.sources.lakehouse import Lakehouse
from crashlake.sources.tables import read_table, overwrite_folder

log = logging.getLogger(__name__)

# An in-progress write is indistinguishable from a failed one, so recent objects are excluded.
GRACE_HOURS = 168


def orphan_objects(
    objects: DataFrame, tables: DataFrame, partitions: DataFrame, grace_hours: int
) -> DataFrame:
    """Return orphans more than ``grace_hours`` older than the newest object, excluding markers, with a ``reason``.

    Objects under a ``_temporary`` folder are "unfinished". Otherwise, objects under any partition location are in use.
    The rest are "unregistered" if under a table location (the longest match is ``table_root``), or "no_table" if not.
    Each distinct folder is matched to the locations once, using an equi-join on its ancestor paths.
    """
    age = objects.agg(F.max(unix_micros("modified_at"))).scalar() - unix_micros(
        "modified_at"
    )
    is_marker = substring_index("object_key", "/", -1).isin("", "_SUCCESS")
    candidates = objects.filter(
        (age > timedelta(hours=grace_hours) // timedelta(microseconds=1)) & ~is_marker
    )
    candidates = candidates.withColumn("folder", folder_of("object_key"))

    root = ensure_trailing_slash("location").alias("root")
    locations = tables.select(root, lit(True).alias("is_table")).union(
        partitions.select(root, lit(False))
    )
    ancestors = explode_ancestor_paths(pin(candidates.select("folder").distinct()))
    folder_matches = skew_aware_join(
        ancestors, (pin(locations.distinct()), ["root"]), spread_by="folder"
    ).groupBy("folder")
    folder_usage = folder_matches.agg(
        F.max(when(col("is_table"), length("root"))).alias("root_length"),
        bool_or(~col("is_table")).alias("in_use"),
    )
    reason = (
        when(col("folder").rlike(r"(\A|/)_temporary/"), "unfinished")
        .when(col("in_use"), None)
        .when(isnotnull("root_length"), "unregistered")
        .otherwise("no_table")
    )
    with_usage = skew_aware_join(
        candidates, (pin(folder_usage), ["folder"]), spread_by="object_key", how="left"
    )
    table_root = left("folder", "root_length").alias("table_root")
    classified = with_usage.select(
        "object_key", reason.alias("reason"), table_root, "size_bytes", "modified_at"
    )
    return classified.filter(isnotnull("reason"))


def find_orphan_objects(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    grace_hours: int = GRACE_HOURS,
) -> DataFrame:
    """List orphan objects left in the bucket by failed writes, legacy layouts and dropped partitions or tables."""
    inputs = [
        read_table(spark, data_dir, name)
        for name in ("lake_objects", "catalog_tables", "catalog_partitions")
    ]
    folder = Lakehouse.at(spark, out_dir).folder("orphan_objects")
    orphans = overwrite_folder(orphan_objects(*inputs, grace_hours), folder)
    totals = orphans.groupBy("reason").agg(
        count("*"), F.sum(col("size_bytes").cast("decimal(20, 0)"))
    )
    for reason, n_objects, n_bytes in sorted(totals.collect()):
        log.info("%d objects with %d bytes are %s", n_objects, n_bytes, reason)
    return orphans
