"""CSV with a header that round-trips arbitrary text: embedded quotes are doubled and backslashes are literal."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from crashlake.sources.catalog import quote_identifier

CSV_OPTIONS = {
    "header": True,
    "encoding": "UTF-8",
    "escape": '"',
    # If unset, the reader defaults this to NUL and drops that character from quoted values.
    "charToEscapeQuoteEscaping": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

# Multiline CSV files are not splittable, so file size determines the input size of each read task.
MAX_RECORDS_PER_FILE = 500_000

# Use gzip for compatibility with non-Spark tools. Readers detect the codec from the file extension.
FAST_GZIP = {"compression": "gzip", "zlib.compress.level": "THREE"}


def write_raw_csv(df: DataFrame, folder: str, compressed: bool = False) -> None:
    """Overwrite ``folder`` with ``df`` as CSV. Empty strings and nulls both read back as null."""
    writer = df.write.options(
        **CSV_OPTIONS, emptyValue="", maxRecordsPerFile=MAX_RECORDS_PER_FILE
    )
    writer.options(**(FAST_GZIP if compressed else {})).csv(folder, mode="overwrite")


def read_raw_csv(
    spark: SparkSession, path: str, column_names: Sequence[str], multi_line: bool = True
) -> DataFrame:
    """Read ``column_names`` as strings, matching the header case-insensitively and ignoring other columns.

    All files must have the same header; a mismatch fails the read instead of misaligning values.
    Pass ``multi_line=False`` for files known to contain no quoted line breaks, so that large
    files can be split across tasks.
    """
    raw_df = spark.read.options(
        **CSV_OPTIONS, multiLine=multi_line, enforceSchema=False
    ).csv(path)
    header = {name.lower(): name for name in raw_df.columns}
    missing = [name for name in column_names if name.lower() not in header]
    if missing:
        raise ValueError(f"The CSV header in {path} lacks {', '.join(missing)}")
    return raw_df.select(
        [
            col(quote_identifier(header[name.lower()])).alias(name)
            for name in column_names
        ]
    )
