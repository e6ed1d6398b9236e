"""Standalone pipeline steps that operate on arbitrary file paths or an existing lakehouse.

Other jobs start from the input tables and build their own dependencies. Each step here performs one task
without rebuilding anything upstream, so a scheduler can run and retry the steps individually.
"""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import isnotnull

from crashlake.functions.paths import is_parquet
from crashlake.lake.archive_audits import file_previews
from crashlake.lake.compaction import compact_store
from crashlake.lake.file_schemas import get_first_file_columns
from crashlake.lake.file_trees import inspect_tree, migrate_tree, rewrite_tree
from crashlake.lake.layouts import MONTHLY_LAYOUT, NESTED_LAYOUT, upgrade_to_curated
from crashlake.lake.table_audit import audit_table
from crashlake.plans.releases import ReleaseManager
from crashlake.revisions.merge import ReportStore, merge_and_count
from crashlake.schemas import INPUT_TABLES, RAW_COLUMNS, TYPED
from crashlake.scratch import pin
from crashlake.sources.drifted import read_with_schema_drift
from crashlake.sources.filesystem import exists
from crashlake.sources.lakehouse import Lakehouse
from crashlake.sources.raw_csv import read_raw_csv
from crashlake.sources.stored_files import FileTree, list_objects, with_footer_metadata
from crashlake.warehouse.catalog_table import curated_table
from crashlake.warehouse.curation import curated_store, store_curated
from crashlake.warehouse.incremental import refresh_star
from crashlake.warehouse.landing import land_reports, landing_folder
from crashlake.warehouse.models import build_models_from_table

log = logging.getLogger(__name__)


def land_dataset(
    spark: SparkSession, source: str, out_dir: str, source_format: str = "parquet"
) -> DataFrame:
    """Ingest a downloaded Parquet, ORC or JSON Lines dataset into the raw CSV layer, keeping all columns."""
    lake = Lakehouse.at(spark, out_dir)
    dataset = spark.read.load(source, format=source_format)
    land_reports(dataset, lake)
    return read_raw_csv(spark, landing_folder(lake), dataset.columns)


def curate_csv(
    spark: SparkSession,
    out_dir: str,
    source: str | None = None,
    multi_line: bool = True,
) -> DataFrame:
    """Curate CSV files with headers (the raw layer by default) into year partitions, overwriting the last run.

    Disable ``multi_line`` for large files without quoted line breaks, so Spark can split them across tasks.
    """
    lake = Lakehouse.at(spark, out_dir)
    store_curated(
        read_raw_csv(spark, source or landing_folder(lake), RAW_COLUMNS, multi_line),
        lake,
    )
    return curated_store(lake).read()


def declare_table(spark: SparkSession, out_dir: str) -> DataFrame:
    """Recreate the external table over the curated directory. It is empty until partitions are registered."""
    table = curated_table(Lakehouse.at(spark, out_dir))
    table.recreate()
    return table.read()


def register_years(spark: SparkSession, out_dir: str) -> DataFrame:
    """Register missing year partitions on the external table and list its partitions."""
    table = curated_table(Lakehouse.at(spark, out_dir))
    table.register_stored_years()
    return table.partitions()


def unregister_years(
    spark: SparkSession, out_dir: str, year: int | None = None
) -> DataFrame:
    """Drop one or all year partitions from the external table, keeping the files, and list those remaining."""
    table = curated_table(Lakehouse.at(spark, out_dir))
    table.drop_years(table.registered_years() if year is None else [year])
    return table.partitions()


def check_table(spark: SparkSession, out_dir: str) -> DataFrame:
    """Validate the external table's partitions and columns against its data files."""
    return audit_table(curated_table(Lakehouse.at(spark, out_dir)))


def compact_curated(spark: SparkSession, out_dir: str) -> DataFrame:
    """Compact the curated year partitions that consist mostly of small files, and report on every year."""
    return compact_store(curated_store(Lakehouse.at(spark, out_dir)))


def refresh_models(
    spark: SparkSession,
    out_dir: str,
    min_year: int | None = None,
    source_table: str | None = None,
) -> DataFrame:
    """Rebuild the staging, fact and dimension models from a table's registered partitions and return the fact table.

    The source defaults to the lakehouse's curated table. It is first created over the curated files only
    if it is missing from the catalog, as happens without a persistent metastore.
    """
    lake = Lakehouse.at(spark, out_dir)
    default_table = curated_table(lake)
    if source_table is None and not spark.catalog.tableExists(default_table.name):
        if not exists(spark, default_table.store.root):
            raise FileNotFoundError(
                f"Nothing has been curated in {default_table.store.root} yet"
            )
        log.info(
            "The catalog lacks %s; declaring it with all stored years",
            default_table.name,
        )
        default_table.rebuild()
    return build_models_from_table(
        source_table or default_table.name, lake, min_year
    ).fact


def publish_release(
    spark: SparkSession, source: str, out_dir: str, edition: int, resume: bool = False
) -> DataFrame:
    """Atomically publish Parquet reports as a release of the raw layer, fact table and dimensions.

    After a failure, ``resume`` reuses the completed layers. Use it only if the reports have not changed.
    """
    reports = spark.read.schema(INPUT_TABLES["crash_reports"]).parquet(source)
    return (
        ReleaseManager(Lakehouse.at(spark, out_dir))
        .publish(reports, edition, resume)
        .totals()
    )


def roll_back_release(spark: SparkSession, out_dir: str) -> DataFrame:
    """Roll back to the previous release without rebuilding it, and return its totals per layer."""
    return ReleaseManager(Lakehouse.at(spark, out_dir)).roll_back().totals()


def apply_revisions(spark: SparkSession, source: str, out_dir: str) -> DataFrame:
    """Merge a new Parquet revision feed into the stored reports and yearly star schema, and report on every year.

    Uses the store initialized by ``merge_revisions``. Only the year partitions affected by the feed are rewritten.
    """
    lake = Lakehouse.at(spark, out_dir)
    store = ReportStore(lake)
    feed = spark.read.schema(INPUT_TABLES["report_revisions"]).parquet(source)
    yearly_counts = merge_and_count(store, feed)
    store.set_aside_unusable(feed)
    refresh_star(store.reports, lake)
    return yearly_counts


def flatten_files(spark: SparkSession, source: str, out_dir: str) -> DataFrame:
    """Rewrite the readable ``Year=Y/data.parquet/`` files under a path into year partitions, and list every file."""
    return rewrite_tree(
        FileTree(spark, source), NESTED_LAYOUT, Lakehouse.at(spark, out_dir)
    ).rows


def coarsen_files(spark: SparkSession, source: str, out_dir: str) -> DataFrame:
    """Rewrite the readable ``Year=Y/Month=M/`` files under a path into year partitions, and list every file."""
    return rewrite_tree(
        FileTree(spark, source), MONTHLY_LAYOUT, Lakehouse.at(spark, out_dir)
    ).rows


def migrate_files(spark: SparkSession, source: str, out_dir: str) -> DataFrame:
    """Migrate crash files in any layout under a path into one typed, year-partitioned store, and list every file."""
    return migrate_tree(FileTree(spark, source), Lakehouse.at(spark, out_dir))


def upgrade_files(spark: SparkSession, sources: str, out_dir: str) -> DataFrame:
    """Upgrade typed files with older schema versions into one store with the curated schema.

    ``sources`` is a comma-separated list of directories. Column name casing and types may differ between them.
    """
    source_paths = {path: path for path in sources.split(",")}
    return upgrade_to_curated(
        read_with_schema_drift(spark, source_paths, TYPED), Lakehouse.at(spark, out_dir)
    )


def describe_files(spark: SparkSession, source: str) -> DataFrame:
    """List the columns and types from the footer of the first Parquet file in each directory under a path."""
    return get_first_file_columns(list_objects(spark, source))


def inspect_files(spark: SparkSession, source: str, n_values: int = 5) -> DataFrame:
    """List each file under a path with its schema, row count and first values, or flag it as unreadable."""
    return inspect_tree(FileTree(spark, source), n_values)


def preview_files(spark: SparkSession, source: str, n_rows: int = 5) -> DataFrame:
    """Return the first rows and the row count of a Parquet file, or of each Parquet file under a directory.

    An unreadable file yields a single row containing only its path.
    """
    tree = FileTree(spark, source)
    files = pin(with_footer_metadata(tree.files().filter(is_parquet("file_path"))))
    unreadable = files.filter(isnotnull("problem")).select("file_path")
    return file_previews(tree.read(files), n_rows).unionByName(
        unreadable, allowMissingColumns=True
    )
