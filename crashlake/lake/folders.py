"""Match object keys to table roots with an equi-join instead of a prefix match."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat_ws, lit, posexplode, split

from crashlake.functions.paths import ensure_trailing_slash

TABLE_KEY = ("schemaname", "tablename")


def with_table_root(tables: DataFrame) -> DataFrame:
    """Replace each catalog table's ``location`` with a ``root`` column that always ends in "/"."""
    return tables.withColumn("root", ensure_trailing_slash("location")).drop("location")


def explode_ancestor_paths(folders: DataFrame) -> DataFrame:
    """Explode each ``folder`` into one row per ancestor path (``root``), with the next segment as ``child``.

    The folder itself is included as the last root, with an empty child. This turns a prefix match against
    all tables into an equi-join on ``root``, at the cost of one row per path segment.
    """
    segments = split("folder", "/")
    exploded = folders.select("*", posexplode(segments).alias("depth", "child"))
    return exploded.withColumn(
        "root", concat_ws("/", F.slice(segments, 1, col("depth")), lit(""))
    ).drop("depth")
