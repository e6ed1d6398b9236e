"""Read Parquet files with schema drift: differences in column name case, data types and column sets."""

from collections.abc import Iterable, Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit
from pyspark.sql.types import DataType, IntegralType, NullType, NumericType, StructType

from crashlake.schemas import DOUBLE, LONG, TEXT, columns
from crashlake.sources.catalog import quote_identifier


def merge_schemas(schemas: Iterable[StructType]) -> StructType:
    """Merge ``schemas``, keeping each name's first-seen case. Conflicting types widen to bigint, double or string."""
    canonical_names: dict[str, str] = {}
    types: dict[str, set[DataType]] = {}
    for field in (field for schema in schemas for field in schema):
        types.setdefault(
            canonical_names.setdefault(field.name.lower(), field.name), set()
        ).add(field.dataType)
    return columns(
        **{
            name: _widest_type(source_types - {NullType()})
            for name, source_types in types.items()
        }
    )


def _widest_type(types: set[DataType]) -> DataType:
    if len(types) == 1:
        return types.pop()
    for base_type, widest in ((IntegralType, LONG), (NumericType, DOUBLE)):
        if all(isinstance(dtype, base_type) for dtype in types):
            return widest
    return TEXT


def align_to_schema(df: DataFrame, schema: StructType) -> list[Column]:
    """Return expressions that cast ``df`` to ``schema``, using the first case-insensitive match for each column.

    Missing columns and values that cannot be cast to the target type become null.
    """
    by_name = {
        name.lower(): col(quote_identifier(name)) for name in reversed(df.columns)
    }
    return [
        by_name.get(field.name.lower(), lit(None))
        .try_cast(field.dataType)
        .alias(field.name)
        for field in schema
    ]


def read_with_schema_drift(
    spark: SparkSession, folders: Mapping[str, str], schema: StructType
) -> DataFrame:
    """Read each folder, align it to ``schema`` and union the results, adding its key in ``folders`` as ``variant``.

    Files within a variant must share a schema. Spark's ``mergeSchema`` is not enough here: it
    fails when a column is stored as an integer in one file and as a double in another.
    """

    def read_variant(variant: str, folder: str) -> DataFrame:
        df = spark.read.parquet(
            folder, recursiveFileLookup=True, pathGlobFilter="*.parquet"
        )
        return df.select(*align_to_schema(df, schema), lit(variant).alias("variant"))

    return reduce(
        DataFrame.unionByName,
        [read_variant(variant, folder) for variant, folder in folders.items()],
    )
