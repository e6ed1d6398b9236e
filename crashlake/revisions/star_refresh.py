"""Propagate merged revisions to the star schema."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, lit

from crashlake.revisions.feed import read_reports_and_feed
from crashlake.revisions.merge import ReportStore
from crashlake.scratch import pin
from crashlake.sources.lakehouse import Lakehouse
from crashlake.warehouse.incremental import refresh_star
from crashlake.warehouse.models import MARTS, Star


def _table_row_counts(star: Star, count_col: str) -> DataFrame:
    counts = [
        df.agg(lit(mart.name).alias("model"), count("*").alias(count_col))
        for mart, df in zip(MARTS, star)
    ]
    return pin(reduce(DataFrame.unionByName, counts))


def incremental_star_refresh(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Merge the feed, refresh the star schema's affected years and return each model's before and after row counts.

    A dimension member is removed once corrections or withdrawals leave no report referencing it.
    """
    lake = Lakehouse.at(spark, out_dir)
    store = ReportStore(lake)
    published, feed = read_reports_and_feed(spark, data_dir)
    store.load(published)
    counts_before = _table_row_counts(refresh_star(store.reports, lake), "rows_before")
    store.merge(feed)
    return counts_before.join(
        _table_row_counts(refresh_star(store.reports, lake), "rows_after"), "model"
    )
