"""An append-only operator dimension whose surrogate keys stay stable as the feed adds members."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, zeroifnull

from crashlake.operators.lookup import lookup_join
from crashlake.operators.surrogate_keys import with_surrogate_key
from crashlake.revisions.feed import is_upsert, is_valid_revision
from crashlake.schemas import FLAG, LONG, TEXT, columns
from crashlake.sources.lakehouse import Lakehouse
from crashlake.sources.tables import read_if_present, read_table
from crashlake.warehouse.curation import curate
from crashlake.warehouse.models import operator_members, read_staging_rows, staging_rows

KEYED_OPERATORS = columns(country=TEXT, operator=TEXT, operator_key=LONG, is_new=FLAG)


def insert_unseen_operators(members: DataFrame, folder: str, from_feed: bool) -> None:
    """Append new (country, operator) pairs with keys above the current maximum. Existing files are unchanged."""
    existing = read_if_present(members.sparkSession, folder, KEYED_OPERATORS)
    max_key = existing.agg(zeroifnull(F.max("operator_key"))).first()[0]
    new_members = lookup_join(members, existing, ["country", "operator"], "left_anti")
    keyed_members = with_surrogate_key(new_members, "operator_key", after=max_key)
    keyed_members.withColumn("is_new", lit(from_feed)).write.parquet(
        folder, mode="append"
    )


def merge_dim_operator(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Assign surrogate keys to published (country, operator) pairs, then add feed-only pairs flagged ``is_new``."""
    folder = Lakehouse.at(spark, out_dir).folder("growing_dim_operator")
    insert_unseen_operators(
        operator_members(read_staging_rows(spark, data_dir)), folder, from_feed=False
    )
    upserts = read_table(spark, data_dir, "report_revisions").filter(
        is_valid_revision() & is_upsert()
    )
    insert_unseen_operators(
        operator_members(staging_rows(curate(upserts))), folder, from_feed=True
    )
    return read_if_present(spark, folder, KEYED_OPERATORS)
