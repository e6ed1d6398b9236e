"""CSV deliveries from reporting desks. Each has its own header and supersedes earlier files with the same name."""

import logging
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_join,
    array_position,
    coalesce,
    col,
    greatest,
    isnotnull,
    isnull,
    lit,
    lower,
    posexplode,
    size,
    transform,
    try_element_at,
    when,
)

from crashlake.concurrency import run_concurrently
from crashlake.functions.basics import null_if_empty
from crashlake.functions.csv_text import (
    first_record,
    has_unclosed_quote,
    split_fields,
    split_records,
    unquote,
)
from crashlake.operators.lookup import lookup_join
from crashlake.operators.top import latest_per_group
from crashlake.schemas import CURATED, LONG, RAW_COLUMNS, TEXT, columns, concat_schemas
from crashlake.sources.lakehouse import Lakehouse
from crashlake.sources.tables import read_table, overwrite_folder
from crashlake.warehouse.curation import curate

log = logging.getLogger(__name__)

LANDING_ORDER = ("landed_at", "file_id")
LINEAGE_SCHEMA = columns(file_name=TEXT, file_id=LONG)


def latest_landings(files: DataFrame) -> DataFrame:
    return latest_per_group(files, ["file_name"], LANDING_ORDER)


def with_header(files: DataFrame) -> DataFrame:
    """Add each file's lowercased ``header`` (null for an empty file) and the raw columns ``missing`` from it."""
    header = transform(
        split_fields(first_record("csv_text")), lambda field: lower(unquote(field))
    )
    required = lit(list(RAW_COLUMNS))
    missing = coalesce(array_except(required, "header"), required)
    return files.withColumn("header", header).withColumn("missing", missing)


def _header_error() -> Column:
    return when(isnull("header"), "empty").when(size("missing") > 0, "bad_header")


def parse_raw_records(files: DataFrame, keep: Sequence[str]) -> DataFrame:
    """Return one row per data record with the ``keep`` and raw columns, skipping files that lack a raw column."""
    positions = array(
        [array_position("header", name).cast("int") for name in RAW_COLUMNS]
    )
    loadable = (
        with_header(files).filter(size("missing") == 0).withColumn("places", positions)
    )
    records = loadable.select(
        *keep,
        "places",
        posexplode(split_records("csv_text")).alias("record_no", "record")
    )
    fields = records.filter(col("record_no") > 0).withColumn(
        "fields", split_fields("record")
    )
    values = [
        null_if_empty(unquote(try_element_at("fields", col("places")[index]))).alias(
            name
        )
        for index, name in enumerate(RAW_COLUMNS)
    ]
    return fields.select(*keep, *values)


def curate_deliveries(
    files: DataFrame, active_files: DataFrame | None = None
) -> DataFrame:
    """Curate the records of ``active_files`` (default: the latest per name), adding ``file_name`` and ``file_id``.

    To avoid shuffling CSV text, files are ranked on metadata alone and parsed in the task that reads them.
    Records from superseded files are dropped afterwards, with a broadcast join if the ID set is small enough.
    """
    metadata = files.select("file_name", *LANDING_ORDER)
    active_ids = (
        latest_landings(metadata) if active_files is None else active_files
    ).select("file_name", col("file_id").alias("id"))
    superseded = metadata.join(active_ids, "file_name", "left").filter(
        ~col("id").eqNullSafe(col("file_id"))
    )
    records = curate(
        parse_raw_records(files, LINEAGE_SCHEMA.names), keep=LINEAGE_SCHEMA.names
    )
    # Avoid an anti join: Spark would push it below the parsing step, where rows still carry the CSV text.
    flagged = lookup_join(
        records,
        superseded.select("file_id", lit(True).alias("replaced")),
        ["file_id"],
        "left",
    )
    return flagged.filter(isnull("replaced")).drop("replaced")


def unloadable_landings(files: DataFrame) -> DataFrame:
    """Return the files whose latest version is empty or lacks a required column, with the rejection reason."""
    checked = with_header(files).select(
        "file_name", *LANDING_ORDER, _header_error().alias("reason"), "missing"
    )
    return latest_landings(checked).filter(isnotnull("reason"))


def check_files(files: DataFrame) -> DataFrame:
    """Validate each file with row-level expressions to avoid a shuffle."""
    parsed = with_header(files).withColumn(
        "records", split_records(coalesce("csv_text", lit("")))
    )
    with_widths = parsed.withColumn(
        "widths", transform("records", lambda record: size(split_fields(record)))
    )
    with_counts = with_widths.withColumns(
        {
            "n_records": greatest(size("widths") - 1, lit(0)).cast("long"),
            "n_short": size(
                F.filter("widths", lambda width: width < size("header"))
            ).cast("long"),
            "n_long": size(
                F.filter("widths", lambda width: width > size("header"))
            ).cast("long"),
        }
    )
    last_field = try_element_at(
        split_fields(try_element_at("records", lit(-1))), lit(-1)
    )
    status = (
        _header_error()
        .when(has_unclosed_quote(last_field), "truncated")
        .when(col("n_short") + col("n_long") > 0, "ragged")
        .otherwise("ok")
    )
    missing_columns = array_join("missing", ",").alias("missing_columns")
    return with_counts.select(
        "file_id",
        "n_records",
        "n_short",
        "n_long",
        missing_columns,
        status.alias("status"),
    )


def validate_landed_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check every delivery for missing columns, ragged records and truncation before it is loaded."""
    return check_files(read_table(spark, data_dir, "landed_files"))


def curate_landed_files(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Curate the latest delivery of each file name into year partitions and write a list of rejected files."""
    lake = Lakehouse.at(spark, out_dir)
    files = read_table(spark, data_dir, "landed_files")
    store = lake.store(
        "curated_deliveries", concat_schemas(columns(file_id=LONG), CURATED)
    )

    def write_rejected() -> None:
        folder = lake.folder("deliveries_set_aside")
        n_rejected = overwrite_folder(unloadable_landings(files), folder).count()
        log.info("Set aside %d deliveries, listed in %s", n_rejected, folder)

    run_concurrently(
        spark, [write_rejected, lambda: store.replace_all(curate_deliveries(files))]
    )
    return store.read()
