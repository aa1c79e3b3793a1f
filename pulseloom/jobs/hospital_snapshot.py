"""Snapshot the hospital data required for matching to avoid repeated reads of the database."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from pulseloom import storage
from pulseloom.sinks.tables import Table
from pulseloom.sources.hospital import HOSPITAL_SCHEMAS, HospitalTables
from pulseloom.sources.namespaces import (
    Namespace,
    ParquetFolder,
    SourceError,
    as_namespace,
)
from pulseloom.sources.schemas import TableSchema


def snapshot_hospital(
    spark: SparkSession, source: Namespace | str, output_dir: str
) -> ParquetFolder:
    """Write the required columns of the four hospital tables, overwriting any previous snapshot.

    All four tables are validated before any is written. The result, ``<output_dir>/hospital``, can
    be used as the hospital source for the export jobs.
    """
    snapshot = ParquetFolder(storage.qualify_path(spark, f"{output_dir}/hospital"))
    source = as_namespace(source)
    if isinstance(source, ParquetFolder):
        if storage.qualify_path(spark, source.folder) == snapshot.folder:
            raise SourceError(
                f"The snapshot would replace its own source, {snapshot.folder}"
            )
    for schema, df in zip(
        HOSPITAL_SCHEMAS, HospitalTables.read(spark, source), strict=True
    ):
        required_schema = TableSchema(schema.name, schema.required)
        Table(
            spark, snapshot.folder, f"{schema.name}.parquet", required_schema.ddl
        ).write(df)
    return snapshot


def profile_hospital(hospital: HospitalTables) -> DataFrame:
    """Return exact row, null and distinct counts for each column required for matching."""
    profiles = map(_profile_table, HOSPITAL_SCHEMAS, hospital)
    return reduce(DataFrame.union, profiles)


def _profile_table(schema: TableSchema, rows: DataFrame) -> DataFrame:
    column_stats_sql = ", ".join(
        f"""struct('{schema.name}' AS table_name, '{column}' AS column_name, count(*) AS row_count,
                   count_if({column} IS NULL) AS null_count,
                   count(DISTINCT {column}) AS distinct_count)"""
        for column in schema.required
    )
    return rows.selectExpr(f"array({column_stats_sql}) AS profile").selectExpr(
        "inline(profile)"
    )
