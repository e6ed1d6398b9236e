"""Catalog operations for stored data. All tables are external, so no statement here deletes data files."""

import logging
import re
from collections.abc import Iterable
from dataclasses import dataclass

import pyarrow as pa
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from crashlake.schemas import INPUT_TABLES
from crashlake.sources.filesystem import list_subfolders
from crashlake.sources.partitioned import PartitionedStore

log = logging.getLogger(__name__)

YEAR_PARTITION_PATTERN = re.compile(r"year=([0-9]{4})", re.IGNORECASE)


def quote_literal(value: str) -> str:
    """Escape and quote ``value`` as a SQL string literal."""
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"


def quote_identifier(*parts: str) -> str:
    """Return a backtick-quoted, optionally qualified identifier."""
    return ".".join("`" + part.replace("`", "``") + "`" for part in parts)


def create_database(spark: SparkSession, database: str, location: str) -> None:
    spark.sql(
        f"CREATE DATABASE IF NOT EXISTS {quote_identifier(database)} LOCATION {quote_literal(location)}"
    )


@dataclass(frozen=True)
class ExternalTable:
    """A year-partitioned external table that exposes only its registered partitions.

    Partition lists are collected to the driver; four-digit years limit them to 10,000 entries.
    """

    database: str
    table: str
    store: PartitionedStore

    @property
    def name(self) -> str:
        return quote_identifier(self.database, self.table)

    def read(self) -> DataFrame:
        return self.store.spark.table(self.name)

    def recreate(self) -> None:
        """Drop and recreate the table with the store's schema and no registered partitions."""
        self._sql(f"DROP TABLE IF EXISTS {self.name}")
        self._sql(
            f"CREATE TABLE {self.name} ({self.store.schema.toDDL()}) USING PARQUET "
            f"PARTITIONED BY (year) LOCATION {quote_literal(self.store.root)}"
        )

    def register_stored_years(self) -> list[int]:
        """Register every partition folder with a four-digit year and return those years.

        ``MSCK REPAIR TABLE`` would also expose the null-year partition, which should stay hidden.
        """
        matches = map(
            YEAR_PARTITION_PATTERN.fullmatch,
            list_subfolders(self.store.spark, self.store.root),
        )
        folders = {
            int(match[1]): f"{self.store.root}/{match[0]}" for match in matches if match
        }
        if folders:
            specs = (
                f"PARTITION (year = {year}) LOCATION {quote_literal(path)}"
                for year, path in folders.items()
            )
            self._sql(f"ALTER TABLE {self.name} ADD IF NOT EXISTS {' '.join(specs)}")
        log.info("Registered %d year folders with %s", len(folders), self.name)
        return sorted(folders)

    def rebuild(self) -> None:
        self.recreate()
        self.register_stored_years()

    def partitions(self) -> DataFrame:
        return self._sql(f"SHOW PARTITIONS {self.name}")

    def registered_years(self) -> list[int]:
        values = (
            row.partition.removeprefix("year=") for row in self.partitions().collect()
        )
        return sorted(int(value) for value in values if value.isdigit())

    def drop_years(self, years: Iterable[int]) -> list[int]:
        """Drop year partitions from the catalog, keeping their files. Log, skip and return any years that fail."""
        years = sorted(set(years))
        if not years:
            return []
        try:
            specs = ", ".join(f"PARTITION (year = {year:d})" for year in years)
            self._sql(f"ALTER TABLE {self.name} DROP {specs}")
        except AnalysisException as error:
            if len(years) > 1:
                return [failed for year in years for failed in self.drop_years([year])]
            log.warning(
                "Could not drop year %d from %s: %s", years[0], self.name, error
            )
            return years
        return []

    def export(self) -> tuple[DataFrame, DataFrame]:
        """Return this table's catalog metadata as ``catalog_tables`` and ``catalog_partitions`` DataFrames."""

        def to_dataframe(table: str, entries: list[dict]) -> DataFrame:
            rows = [
                {"schemaname": self.database, "tablename": self.table, **entry}
                for entry in entries
            ]
            return self.store.spark.createDataFrame(
                pa.Table.from_pylist(rows, to_arrow_schema(INPUT_TABLES[table]))
            )

        def get_location(entry) -> str:
            return self.store.spark._jvm.org.apache.hadoop.fs.Path(
                entry.location()
            ).toString()

        # Use the JVM catalog API: SQL would need one statement and one metastore call per partition location.
        state = self.store.spark._jsparkSession.sessionState()
        table_id = state.sqlParser().parseTableIdentifier(self.name)
        scala = self.store.spark._jvm.scala
        jvm_partitions = state.catalog().listPartitions(table_id, scala.Option.empty())
        partitions = [
            {"partition_year": int(year), "location": get_location(partition)}
            for partition in scala.jdk.javaapi.CollectionConverters.asJava(
                jvm_partitions
            )
            if (year := partition.spec().apply("year")).isdigit()
        ]
        fields = [
            {"name": name, "dtype": dtype}
            for name, dtype in self.read().drop("year").dtypes
        ]
        entry = {
            "location": get_location(state.catalog().getTableMetadata(table_id)),
            "declared_schema": fields,
        }
        return to_dataframe("catalog_tables", [entry]), to_dataframe(
            "catalog_partitions", partitions
        )

    def _sql(self, statement: str) -> DataFrame:
        return self.store.spark.sql(statement)
