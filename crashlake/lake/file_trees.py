"""Inspect and rewrite directory trees of physical files, reporting the outcome for every file."""

import logging
from typing import NamedTuple

import pyarrow as pa
from pyarrow import parquet
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, isnotnull, isnull, lit, when
from pyspark.sql.pandas.types import from_arrow_schema
from pyspark.sql.types import StructType

from crashlake.functions.basics import known_sum
from crashlake.lake.layouts import (
    GENERIC_YEAR_LAYOUT,
    PartitionLayout,
    write_partitioned_by_year,
)
from crashlake.operators.controls import CountMismatch
from crashlake.schemas import INT, LONG, TEXT, TYPED, columns
from crashlake.scratch import pin
from crashlake.sources.lakehouse import Lakehouse
from crashlake.sources.stored_files import FileTree, inspect_files, with_footer_metadata
from crashlake.sources.tables import overwrite_folder

log = logging.getLogger(__name__)

REWRITTEN = "rewritten"


class RewriteResult(NamedTuple):
    rows: DataFrame  # the written rows, each with its source file_path
    manifest: DataFrame  # file_path, status, num_rows and problem for every file


def inspect_tree(tree: FileTree, n_values: int = 5) -> DataFrame:
    """Return one row per file and column with its position, name, type, the file's row count and the first values.

    An unreadable file produces one row with only ``file_path`` set. Only each file's footer and first rows are read.
    """
    value_names = [f"value_{number}" for number in range(1, n_values + 1)]
    output_schema = columns(
        position=INT,
        column_name=TEXT,
        data_type=TEXT,
        n_rows=LONG,
        **dict.fromkeys(value_names, TEXT),
    )
    names = output_schema.names

    def to_strings(values: pa.ChunkedArray) -> list[str | None]:
        try:
            return values.cast(pa.string()).to_pylist()
        except (pa.ArrowNotImplementedError, pa.ArrowInvalid):
            return [
                None if value is None else str(value) for value in values.to_pylist()
            ]

    def describe_file(file: parquet.ParquetFile) -> list[dict]:
        batches = file.iter_batches(batch_size=max(1, n_values))
        head_batches = []
        while sum(map(len, head_batches)) < min(n_values, file.metadata.num_rows):
            head_batches.append(next(batches))
        first_rows = pa.Table.from_batches(head_batches, file.schema_arrow).slice(
            0, n_values
        )
        field_samples = zip(
            from_arrow_schema(file.schema_arrow), map(to_strings, first_rows.columns)
        )
        return [
            dict(
                zip(
                    names,
                    [
                        position,
                        field.name,
                        field.dataType.simpleString(),
                        file.metadata.num_rows,
                        *values,
                    ],
                )
            )
            for position, (field, values) in enumerate(field_samples, start=1)
        ]

    return inspect_files(tree.files(), describe_file, output_schema).select(
        "file_path", *names
    )


def rewrite_tree(
    tree: FileTree,
    layout: PartitionLayout,
    lake: Lakehouse,
    schema: StructType | None = None,
) -> RewriteResult:
    """Rewrite files matching ``layout`` into year partitions, overwriting the previous run, and write a manifest.

    A file is marked "ignored" if it does not match the layout, or "no_year" if its path has no year; neither is opened.
    The rest are validated with a full read, so an "unreadable" file is skipped entirely and the others are "rewritten".
    """
    path_status = when(~layout.holds(), "ignored").when(
        layout.path_columns()["year"].isNull(), "no_year"
    )
    files = tree.files().withColumn("status", path_status)
    scanned_files = pin(
        with_footer_metadata(files.where(isnull("status")), verify_pages=True)
    )
    source_rows = tree.read(scanned_files, schema).withColumns(layout.path_columns())
    written_rows = write_partitioned_by_year(
        source_rows.drop("row_no"), lake, layout.name
    )

    with_status = scanned_files.withColumn(
        "status", when(isnull("problem"), REWRITTEN).otherwise("unreadable")
    )
    all_files = with_status.unionByName(
        files.where(isnotnull("status")), allowMissingColumns=True
    )
    manifest_folder = lake.folder(f"{layout.name}_files")
    manifest = overwrite_folder(
        all_files.select("file_path", "status", "num_rows", "problem"), manifest_folder
    )
    status_counts = sorted(
        manifest.groupBy("status").agg(count("*"), known_sum("num_rows")).collect()
    )
    log.info(
        "Files by status: %s; see %s",
        {status: n_files for status, n_files, _ in status_counts},
        manifest_folder,
    )
    if (n_written := written_rows.count()) != (
        n_read := sum(n_rows for *_, n_rows in status_counts)
    ):
        raise CountMismatch(
            f"{n_written} rows were stored of the {n_read} that the readable files hold"
        )
    return RewriteResult(written_rows, manifest)


def migrate_tree(tree: FileTree, lake: Lakehouse) -> DataFrame:
    """Migrate crash files from all legacy layouts into one year-partitioned store with the declared types.

    Returns each written row with its source file's path and status, plus one null-padded row per skipped file.
    """
    rows, manifest = rewrite_tree(tree, GENERIC_YEAR_LAYOUT, lake, TYPED)
    migrated_rows = rows.select(
        "file_path", lit(REWRITTEN).alias("status"), *TYPED.names, "year"
    )
    skipped_files = manifest.where(col("status") != REWRITTEN).select(
        "file_path", "status"
    )
    return migrated_rows.unionByName(skipped_files, allowMissingColumns=True)
