"""Input table namespaces: a Parquet directory, a catalog database or a JDBC schema."""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Iterable, Mapping
from dataclasses import dataclass, field
from functools import lru_cache

from py4j.protocol import Py4JJavaError
from pyspark.errors import AnalysisException, PySparkException
from pyspark.sql import DataFrame, SparkSession

from pulseloom import storage
from pulseloom.sources.schemas import TableSchema

DEFAULT_JDBC_PARTITIONS = 16


class SourceError(Exception):
    """Raised when a required table, column, setting or checkpoint is missing or unsafe to use."""


@dataclass(frozen=True)
class Namespace(ABC):
    """A set of source tables. ``table_names`` maps logical table names to physical ones."""

    table_names: Mapping[str, str] = field(default_factory=dict, kw_only=True)

    def read(self, spark: SparkSession, schema: TableSchema) -> DataFrame:
        """Read the current table with exactly the columns and types of ``schema``."""
        return self._read(spark, self._name(schema), schema)

    def version(self, spark: SparkSession, schema: TableSchema) -> object | None:
        """Return a token that changes with the table, or None if changes cannot be detected."""
        return None

    def _name(self, schema: TableSchema) -> str:
        return self.table_names.get(schema.name, schema.name)

    @abstractmethod
    def _read(
        self, spark: SparkSession, name: str, schema: TableSchema
    ) -> DataFrame: ...


@dataclass(frozen=True)
class ParquetFolder(Namespace):
    """Tables stored at ``<folder>/<table>.parquet``, each a single file or a directory."""

    folder: str

    def version(self, spark: SparkSession, schema: TableSchema) -> object:
        files = frozenset(self.read(spark, schema).inputFiles())
        return files, storage.modified_at(spark, self._path(self._name(schema)))

    def _path(self, name: str) -> str:
        return f"{self.folder}/{name}.parquet"

    def _read(self, spark: SparkSession, name: str, schema: TableSchema) -> DataFrame:
        return read_parquet(spark, self._path(name), schema)


@dataclass(frozen=True)
class CatalogDatabase(Namespace):
    """Tables in one database of the session catalog."""

    database: str

    def _read(self, spark: SparkSession, name: str, schema: TableSchema) -> DataFrame:
        qualified_name = f"{self.database}.{name}"
        try:
            df = spark.table(qualified_name)
        except AnalysisException as error:
            raise SourceError(
                f"Table {schema.name} is missing: nothing at {qualified_name}"
            ) from error
        return _conform_to_schema(df, schema, qualified_name)


@dataclass(frozen=True)
class JdbcSchema(Namespace):
    """Tables in one schema of a relational database, read over JDBC.

    Each read is split into ``partitions`` ranges of the table's first ID column, with one
    connection per range. ``options`` (e.g. user, password) are passed to Spark's JDBC source for
    every table. ``table_options`` apply per table and override the generated options.
    """

    url: str = field(repr=False)
    schema_name: str
    options: Mapping[str, str] = field(default_factory=dict, repr=False)
    table_options: Mapping[str, Mapping[str, str]] = field(
        default_factory=dict, repr=False
    )
    partitions: int = DEFAULT_JDBC_PARTITIONS

    def _read(self, spark: SparkSession, name: str, schema: TableSchema) -> DataFrame:
        qualified_name = (
            f"{_quote_identifier(self.schema_name)}.{_quote_identifier(name)}"
        )
        overrides = self.table_options.get(schema.name, {})
        try:
            partition_options = (
                {}
                if "partitionColumn" in overrides
                else self._ranges(spark, qualified_name, schema)
            )
            df = self._load(
                spark, {"dbtable": qualified_name, **partition_options, **overrides}
            )
        except (Py4JJavaError, PySparkException) as error:
            raise SourceError(
                f"Table {schema.name} cannot be read from {qualified_name}"
            ) from error
        return _conform_to_schema(df, schema, qualified_name)

    def _ranges(
        self, spark: SparkSession, qualified_name: str, schema: TableSchema
    ) -> dict[str, str]:
        """Build the JDBC partitioning options. Spark still reads null and out-of-bounds IDs."""
        if self.partitions <= 1:
            return {}
        source_columns = self._load(spark, {"dbtable": qualified_name}).columns
        _require_columns(source_columns, schema, qualified_name)
        partition_col = next(
            name
            for name in source_columns
            if name.lower() == next(iter(schema.required))
        )
        bounds_query = f"SELECT MIN({_quote_identifier(partition_col)}) AS low, MAX({_quote_identifier(partition_col)}) AS high FROM {qualified_name}"
        lower_bound, upper_bound = self._load(spark, {"query": bounds_query}).first()
        if lower_bound is None:
            return {}
        return {
            "partitionColumn": partition_col,
            "lowerBound": str(int(lower_bound)),
            "upperBound": str(int(upper_bound)),
            "numPartitions": str(self.partitions),
        }

    def _load(self, spark: SparkSession, options: Mapping[str, str]) -> DataFrame:
        jdbc_options = {
            "url": self.url,
            "fetchsize": "10000",
            **self.options,
            **options,
        }
        return spark.read.format("jdbc").options(**jdbc_options).load()


def as_namespace(source: Namespace | str) -> Namespace:
    """Convert ``source`` to a namespace, treating a plain path as a :class:`ParquetFolder`."""
    return source if isinstance(source, Namespace) else ParquetFolder(str(source))


def read_parquet(spark: SparkSession, path: str, schema: TableSchema) -> DataFrame:
    """Read a Parquet table with a fixed schema.

    Raises ``SourceError`` if the table or a required column is missing.
    """
    if not storage.exists(spark, path):
        raise SourceError(f"Table {schema.name} is missing: nothing at {path}")
    _require_columns(
        _read_column_names(path, storage.modified_at(spark, path)), schema, path
    )
    return spark.read.schema(schema.ddl).parquet(path).selectExpr(*schema.columns)


@lru_cache(maxsize=256)
def _read_column_names(path: str, version: int) -> tuple[str, ...]:
    # An explicit schema silently reads missing columns as null, so check a Parquet footer. This
    # triggers a job, so ``version`` is in the cache key: streams rerun it only if the table changes.
    try:
        return tuple(SparkSession.active().read.parquet(path).columns)
    except AnalysisException as error:
        raise SourceError(f"No Parquet table can be read at {path}") from error


def _require_columns(
    columns: Iterable[str], schema: TableSchema, location: str
) -> set[str]:
    present = {name.lower() for name in columns}
    missing = [name for name in schema.required if name not in present]
    if missing:
        raise SourceError(
            f"Table {schema.name} at {location} lacks columns: {', '.join(missing)}"
        )
    return present


def _conform_to_schema(df: DataFrame, schema: TableSchema, location: str) -> DataFrame:
    present = _require_columns(df.columns, schema, location)
    return df.selectExpr(
        *(
            f"CAST({name if name in present else 'NULL'} AS {data_type}) AS {name}"
            for name, data_type in schema.columns.items()
        )
    )


def _quote_identifier(identifier: str) -> str:
    return '"{}"'.format(identifier.replace('"', '""'))
