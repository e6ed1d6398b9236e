"""Read Parquet directory trees that may contain schema drift or corrupt files.

The file listing is held on the driver, as for any Spark scan. Footers and rows are read on the
executors, and only for the files that the caller has selected by path.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import reduce
from urllib.parse import unquote

import pyarrow as pa
from pyarrow import fs, parquet
from pyspark.errors import PySparkTypeError
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    collect_list,
    isnull,
    lit,
    regexp_replace,
    replace,
    substr,
    url_decode,
)
from pyspark.sql.pandas.types import from_arrow_schema, to_arrow_schema
from pyspark.sql.types import StructType

from crashlake.schemas import (
    COLUMN_LIST,
    INPUT_TABLES,
    INSTANT,
    LONG,
    TEXT,
    columns,
    concat_schemas,
)
from crashlake.sources.drifted import merge_schemas, align_to_schema
from crashlake.sources.filesystem import hadoop_path
from crashlake.sources.tables import empty_dataframe

LINEAGE_SCHEMA = columns(file_path=TEXT, row_no=LONG)

FILES_PER_TASK = 256


def _decode_uri(uri: Column) -> Column:
    return url_decode(replace(uri, lit("+"), lit("%2B")))


@dataclass(frozen=True)
class FileTree:
    """The files under ``root``, which may itself be a single file. Names starting with "_" or "." are ignored.

    ``decode`` maps a path relative to the root to its ``file_path``, for trees with encoded file names.
    """

    spark: SparkSession
    root: str
    decode: Callable[[Column], Column] = lambda path: path

    def files(self) -> DataFrame:
        """List the ``uri`` and ``file_path`` of every file, including empty ones, without opening them."""
        uris = self.spark.read.load(
            self.root, format="binaryFile", recursiveFileLookup=True
        ).inputFiles()
        files = self.spark.createDataFrame(
            pa.table({"uri": pa.array(uris, pa.string())})
        )
        n_tasks = max(
            self.spark.sparkContext.defaultParallelism, len(uris) // FILES_PER_TASK
        )
        return files.repartition(n_tasks, "uri").withColumn(
            "file_path", self._file_path(col("uri"))
        )

    def read(
        self, files: DataFrame, target_schema: StructType | None = None
    ) -> DataFrame:
        """Read ``files``, skipping unreadable ones, and prepend the ``file_path`` and ``row_no`` columns.

        ``files`` must include footer metadata. Files with the same schema are read in a single scan. Each
        scan is aligned to ``target_schema``, which defaults to the merged schema of all scans.
        """
        by_schema = (
            files.where(isnull("problem"))
            .groupBy("file_schema")
            .agg(collect_list("uri").alias("uris"))
        )
        path_groups = sorted(
            sorted(map(unquote, row.uris)) for row in by_schema.collect()
        )
        scans = [
            self.spark.read.option("__globPaths__", False).parquet(*paths)
            for paths in path_groups
        ]
        if target_schema is None:
            target_schema = merge_schemas(
                [scan.drop(*LINEAGE_SCHEMA.names).schema for scan in scans]
            )
        lineage_cols = [
            self._file_path(col("_metadata.file_path")),
            "_metadata.row_index",
        ]
        aligned = [
            scan.select(*lineage_cols, *align_to_schema(scan, target_schema))
            for scan in scans
        ]
        return reduce(
            DataFrame.union,
            aligned,
            empty_dataframe(self.spark, concat_schemas(LINEAGE_SCHEMA, target_schema)),
        )

    def _file_path(self, uri: Column) -> Column:
        filesystem, root = hadoop_path(self.spark, self.root)
        base_dir = filesystem.makeQualified(
            root if filesystem.isDirectory(root) else root.getParent()
        )
        path = _decode_uri(regexp_replace(uri, r"\A[^/]*:(//[^/]*)?", ""))
        return self.decode(
            substr(path, lit(len(base_dir.toUri().getPath().rstrip("/")) + 2))
        )


def inspect_files(
    files: DataFrame,
    extract: Callable[[parquet.ParquetFile], list[dict]],
    extra_schema: StructType,
) -> DataFrame:
    """Apply ``extract`` to the file at each ``uri`` and return one row per extracted record.

    The output has the input columns plus ``size_bytes``, ``modified_at``, ``problem`` and ``extra_schema``.
    An unreadable file yields one row with nulls and the error in ``problem`` instead of failing the job.
    """
    schema = concat_schemas(
        files.schema.toNullable(),
        columns(size_bytes=LONG, modified_at=INSTANT, problem=TEXT),
        extra_schema,
    )
    arrow_schema = to_arrow_schema(schema)

    def inspect_file(file: dict) -> list[dict]:
        filesystem, path = fs.FileSystem.from_uri(
            file["uri"].replace("s3a://", "s3://", 1)
        )
        try:
            file_info = filesystem.get_file_info(path)
            file |= {"size_bytes": file_info.size, "modified_at": file_info.mtime}
            with filesystem.open_input_file(path) as stream:
                return [
                    file | values for values in extract(parquet.ParquetFile(stream))
                ]
        except (OSError, pa.ArrowException, PySparkTypeError) as error:
            return [file | {"problem": str(error)}]

    def inspect_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [row for file in batch.to_pylist() for row in inspect_file(file)]
            yield pa.RecordBatch.from_pylist(rows, arrow_schema)

    return files.mapInArrow(inspect_batches, schema)


def with_footer_metadata(files: DataFrame, verify_pages: bool = False) -> DataFrame:
    """Add each file's ``num_rows`` and ``file_schema`` using ``inspect_files``.

    Only footers are read by default. Set ``verify_pages`` to also detect corrupt pages in files with a valid footer.
    """

    def read_footer(file: parquet.ParquetFile) -> list[dict]:
        fields = from_arrow_schema(file.schema_arrow)
        file_schema = [
            {"name": field.name, "dtype": field.dataType.simpleString()}
            for field in fields
        ]
        return [
            {
                "num_rows": (
                    file.scan_contents() if verify_pages else file.metadata.num_rows
                ),
                "file_schema": file_schema,
            }
        ]

    return inspect_files(
        files, read_footer, columns(num_rows=LONG, file_schema=COLUMN_LIST)
    )


def list_objects(spark: SparkSession, root: str) -> DataFrame:
    """List the non-hidden files under ``root`` as ``lake_objects`` rows, keyed by full path.

    The row count and schema are null for files without a readable footer.
    """
    object_key = _decode_uri(regexp_replace("uri", r"\A([^/]*:)///", "$1/"))
    file_metadata = with_footer_metadata(FileTree(spark, root).files()).withColumn(
        "object_key", object_key
    )
    return file_metadata.select(INPUT_TABLES["lake_objects"].names)
