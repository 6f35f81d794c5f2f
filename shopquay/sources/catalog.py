"""Spark catalog tables used as ingestion sinks."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from shopquay.schemas import require_identifier
from shopquay.sources.files import write_and_count, isolated_write_options
from shopquay.sources.literals import from_rows
from shopquay.sources.storage import StoragePath

DEFAULT_CATALOG = "spark_catalog"
DEFAULT_NAMESPACE = "raw"


def qualified_name(*parts: str) -> str:
    """Validate, quote and join identifiers into a qualified Spark SQL name."""
    return ".".join(f"`{require_identifier(part)}`" for part in parts)


def create_namespace(
    spark: SparkSession, name: str, location: str | None = None
) -> None:
    """Create the namespace with the qualified ``name`` if it does not exist."""
    clause, args = (
        (" LOCATION :location", {"location": location}) if location else ("", None)
    )
    spark.sql(f"CREATE NAMESPACE IF NOT EXISTS {name}{clause}", args)


@dataclass(frozen=True)
class CatalogTable:
    """The table ``catalog.namespace.table``; the namespace and the table are created on demand.

    Data files are stored under ``warehouse`` if it is set. With ``table_format="iceberg"``, which
    requires the Iceberg Spark runtime, an unconfigured catalog is set up on that warehouse.
    """

    spark: SparkSession
    table: str
    namespace: str = DEFAULT_NAMESPACE
    catalog: str = DEFAULT_CATALOG
    warehouse: str | None = None
    table_format: str = "parquet"

    def __post_init__(self) -> None:
        for part in (self.catalog, self.namespace, self.table):
            require_identifier(part)
        if (
            self.table_format == "iceberg"
            and self.warehouse
            and self.catalog != DEFAULT_CATALOG
        ):
            _ensure_iceberg_catalog(self.spark, self.catalog, self.warehouse)

    def __str__(self) -> str:
        return self.name

    @property
    def name(self) -> str:
        """The fully qualified table name."""
        return qualified_name(self.catalog, self.namespace, self.table)

    def exists(self) -> bool:
        """Return whether the table exists, re-registering it if only its data files remain.

        Without a metastore, the session catalog is lost on process exit while the files persist.
        """
        if self.spark.catalog.tableExists(self.name):
            return True
        if self.catalog != DEFAULT_CATALOG or not self._has_files():
            return False
        self._create_namespace()
        self.spark.catalog.createTable(self.name, self._location(), self.table_format)
        return True

    def read(self, schema: StructType | None = None) -> DataFrame:
        """Read the table. With a ``schema``, a missing table returns an empty DataFrame."""
        if schema and not self.exists():
            return from_rows(self.spark, [], schema)
        self.spark.catalog.refreshTable(self.name)
        df = self.spark.table(self.name)
        return df.to(schema.toNullable()) if schema else df

    def replace(self, df: DataFrame) -> int:
        """Overwrite the table with ``df`` and return the number of rows written."""
        return write_and_count(
            df, lambda observed_df: self._write(observed_df, "overwrite")
        )

    def append(self, df: DataFrame) -> int:
        """Append ``df``, matching columns by name, and return the number of rows written."""
        return write_and_count(
            df, lambda observed_df: self._write(observed_df, "append")
        )

    def _write(self, df: DataFrame, mode: str) -> None:
        # Call exists() first so that an append does not recreate the table over unregistered files.
        exists = self.exists()
        self._create_namespace()
        options = {}
        if self.catalog == DEFAULT_CATALOG:
            options = isolated_write_options()
            is_external = (
                exists
                and self.spark.catalog.getTable(self.name).tableType == "EXTERNAL"
            )
            if self.warehouse or (is_external and self._has_files()):
                options["path"] = self._location()
        df.write.saveAsTable(self.name, self.table_format, mode, **options)

    def _create_namespace(self) -> None:
        use_warehouse = self.catalog == DEFAULT_CATALOG and self.warehouse
        location = f"{self.warehouse}/{self.namespace}" if use_warehouse else None
        create_namespace(
            self.spark, qualified_name(self.catalog, self.namespace), location
        )

    def _location(self) -> str:
        """Return the table's storage location in the session catalog."""
        if self.warehouse:
            return f"{self.warehouse}/{self.namespace}/{self.table}"
        table_dir = f"{self.namespace}.db/{self.table}".lower().removeprefix(
            "default.db/"
        )
        return f"{self.spark.conf.get('spark.sql.warehouse.dir')}/{table_dir}"

    def _has_files(self) -> bool:
        return StoragePath(self.spark, self._location()).any_name() is not None


def _ensure_iceberg_catalog(spark: SparkSession, catalog: str, warehouse: str) -> None:
    conf_key = f"spark.sql.catalog.{catalog}"
    if spark.conf.get(conf_key, None) is None:
        spark.conf.set(conf_key, "org.apache.iceberg.spark.SparkCatalog")
        spark.conf.set(f"{conf_key}.type", "hadoop")
        spark.conf.set(f"{conf_key}.warehouse", warehouse)
