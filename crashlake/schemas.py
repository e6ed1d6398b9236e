"""Schema definitions for the input tables and storage layers."""

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

TEXT = StringType()
INT = IntegerType()
LONG = LongType()
DOUBLE = DoubleType()
DATE = DateType()
INSTANT = TimestampType()
FLAG = BooleanType()


def columns(**types: DataType) -> StructType:
    """Build a schema of nullable columns in the given order."""
    return StructType([StructField(name, dtype) for name, dtype in types.items()])


def concat_schemas(*schemas: StructType) -> StructType:
    """Concatenate the fields of ``schemas`` in order."""
    return StructType([field for schema in schemas for field in schema])


COUNT_COLUMNS = ("aboard", "fatalities", "ground")

# The raw string columns that curation reads, and the typed columns it produces.
RAW_COLUMNS = ("date", "location", "operator", "type", *COUNT_COLUMNS)
TYPED_COLUMNS = ("crash_date", "location", "operator", "type", *COUNT_COLUMNS)

REPORT_TEXT_COLUMNS = (
    "date",
    "time",
    "location",
    "operator",
    "flight_no",
    "route",
    "type",
    "registration",
    "serial_no",
    *COUNT_COLUMNS,
    "summary",
)

CURATED = columns(
    crash_date=DATE,
    location=TEXT,
    operator=TEXT,
    type=TEXT,
    aircraft_maker=TEXT,
    aboard=INT,
    fatalities=INT,
    ground=INT,
    survivors=INT,
    is_fatal=FLAG,
    crash_severity=TEXT,
    year=INT,
)
TYPED = StructType([CURATED[name] for name in TYPED_COLUMNS])

COLUMN_LIST = ArrayType(columns(name=TEXT, dtype=TEXT))

INPUT_TABLES = {
    "crash_reports": columns(
        report_id=LONG, **dict.fromkeys(REPORT_TEXT_COLUMNS, TEXT)
    ),
    "report_revisions": columns(
        revision_id=LONG,
        report_id=LONG,
        change_kind=TEXT,
        revised_at=INSTANT,
        received_at=INSTANT,
        **dict.fromkeys(RAW_COLUMNS, TEXT),
    ),
    "landed_files": columns(
        file_id=LONG, file_name=TEXT, landed_at=INSTANT, csv_text=TEXT
    ),
    "archive_rows": concat_schemas(columns(file_path=TEXT, row_no=LONG), TYPED),
    "survival_counts": columns(aircraft_type=TEXT, aboard=LONG, survivors=LONG),
    "lake_objects": columns(
        object_key=TEXT,
        size_bytes=LONG,
        modified_at=INSTANT,
        num_rows=LONG,
        file_schema=COLUMN_LIST,
    ),
    "catalog_tables": columns(
        schemaname=TEXT, tablename=TEXT, location=TEXT, declared_schema=COLUMN_LIST
    ),
    "catalog_partitions": columns(
        schemaname=TEXT, tablename=TEXT, partition_year=INT, location=TEXT
    ),
    "place_names": columns(place_id=LONG, place_name=TEXT, kind=TEXT, parent_id=LONG),
}
