"""The output location of a job: a root folder and its catalog database."""

import hashlib
from dataclasses import dataclass
from typing import Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from crashlake.scratch import register_cleanup, new_scratch_folder
from crashlake.sources.catalog import (
    ExternalTable,
    create_database,
    quote_identifier,
    quote_literal,
)
from crashlake.sources.editions import VersionedFolder
from crashlake.sources.filesystem import qualify_path, read_text, write_text
from crashlake.sources.partitioned import PartitionedStore

DATABASE_SETTING = "spark.crashlake.database"

# Sidecar file stored with a table's data. An empty partitioned table has no files to infer a schema from.
SCHEMA_FILE = "_schema.ddl"


def _default_database_name(root: str) -> str:
    return f"crashlake_{hashlib.sha256(root.encode()).hexdigest()[:12]}"


@dataclass(frozen=True)
class Lakehouse:
    """A storage root and its database. Jobs write only to named subfolders, never to ``root`` itself."""

    spark: SparkSession
    root: str
    database: str

    @classmethod
    def at(cls, spark: SparkSession, out_dir: str | None) -> Self:
        """Return the lakehouse at ``out_dir``, or a temporary one (see ``trial``) if no path is given.

        Unless the session configures a database, its name is derived from the root path, so that
        reruns find the same tables and different lakehouses never share any.
        """
        if not out_dir:
            return cls.trial(spark)
        root = qualify_path(spark, out_dir).rstrip("/")
        return cls(
            spark, root, spark.conf.get(DATABASE_SETTING, _default_database_name(root))
        )

    @classmethod
    def trial(cls, spark: SparkSession) -> Self:
        """Create a temporary lakehouse in scratch space, with its own database to avoid overwriting real tables."""
        root = qualify_path(spark, new_scratch_folder(spark, "lakehouse"))
        database = _default_database_name(root)

        def drop_temp_databases() -> None:
            for (name,) in spark.sql(f"SHOW DATABASES LIKE '{database}*'").collect():
                spark.sql(f"DROP DATABASE {quote_identifier(name)} CASCADE")

        register_cleanup(drop_temp_databases)
        return cls(spark, root, database)

    def folder(self, name: str) -> str:
        return f"{self.root}/{name}"

    def editions(self, name: str) -> VersionedFolder:
        return VersionedFolder(self.spark, self.folder(name))

    def store(self, name: str, schema: StructType) -> PartitionedStore:
        return PartitionedStore(self.spark, self.folder(name), schema)

    def external_table(self, name: str, store: PartitionedStore) -> ExternalTable:
        create_database(self.spark, self.database, self.folder("managed"))
        return ExternalTable(self.database, name, store)

    def table_name(self, name: str) -> str:
        return quote_identifier(self.database, name)

    def table(self, name: str) -> DataFrame:
        return self.spark.table(self.table_name(name))

    def stored_table(self, name: str) -> DataFrame:
        """Read a table by path, which works even if the catalog does not persist across sessions."""
        folder = self.editions(name).current()
        reader = self.spark.read
        ddl = read_text(self.spark, f"{folder}/{SCHEMA_FILE}")
        return (reader.schema(ddl) if ddl else reader).parquet(folder)

    def replace_table(
        self, name: str, df: DataFrame, description: str, by_year: bool = False
    ) -> DataFrame:
        """Overwrite a catalog table with ``df``, set ``description`` as its comment and return the table.

        The data is written as a new version, so ``df`` may read the previous one, which stays current on failure.
        ``by_year`` partitions the table by its last column, ``year``; ``df`` should already be clustered by it.
        """
        schema = df.schema.toNullable()
        ddl = schema.toDDL()
        with self.editions(name).replacement() as folder:
            if by_year:
                PartitionedStore(self.spark, folder, schema).replace_all(
                    df, gathered=True
                )
            else:
                df.write.parquet(folder, mode="overwrite", compression="snappy")
            write_text(self.spark, f"{folder}/{SCHEMA_FILE}", ddl)
        create_database(self.spark, self.database, self.folder("managed"))
        register = self._declare_by_year if by_year else self._declare
        register(
            name,
            f"({ddl}) USING PARQUET LOCATION {quote_literal(folder)} COMMENT {quote_literal(description)}",
        )
        return self.table(name)

    def _declare(self, name: str, definition: str) -> None:
        self.spark.sql(f"DROP TABLE IF EXISTS {self.table_name(name)}")
        self.spark.sql(f"CREATE TABLE {self.table_name(name)} {definition}")

    def _declare_by_year(self, name: str, definition: str) -> None:
        """Register partitions on a staging table, then rename it so readers never see a partial set of years."""
        staging_name = f"{name}_next"
        self._declare(staging_name, f"{definition} PARTITIONED BY (year)")
        self.spark.sql(
            f"ALTER TABLE {self.table_name(staging_name)} RECOVER PARTITIONS"
        )
        self.spark.sql(f"DROP TABLE IF EXISTS {self.table_name(name)}")
        self.spark.sql(
            f"ALTER TABLE {self.table_name(staging_name)} RENAME TO {self.table_name(name)}"
        )
