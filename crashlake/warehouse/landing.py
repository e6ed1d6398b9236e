"""The raw layer: the published dataset stored as gzipped CSV files with headers."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from crashlake.schemas import REPORT_TEXT_COLUMNS
from crashlake.sources.lakehouse import Lakehouse
from crashlake.sources.raw_csv import read_raw_csv, write_raw_csv
from crashlake.sources.tables import read_table

RAW_FOLDER = "raw"


def land_reports(reports: DataFrame, lake: Lakehouse) -> None:
    """Write ``reports`` as a new raw version. The previous version stays current until the write completes."""
    with lake.editions(RAW_FOLDER).replacement() as folder:
        write_raw_csv(reports, folder, compressed=True)


def landing_folder(lake: Lakehouse) -> str:
    return lake.editions(RAW_FOLDER).current()


def read_landed_reports(lake: Lakehouse) -> DataFrame:
    landed = read_raw_csv(
        lake.spark, landing_folder(lake), ["report_id", *REPORT_TEXT_COLUMNS]
    )
    return landed.withColumn("report_id", col("report_id").cast("long"))


def land_raw_csv(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Land the published reports as CSV, replacing the previous version, and read them back.

    Strings round-trip unchanged, including line breaks and surrounding spaces; only empty strings become null.
    """
    lake = Lakehouse.at(spark, out_dir)
    land_reports(read_table(spark, data_dir, "crash_reports"), lake)
    return read_landed_reports(lake)
