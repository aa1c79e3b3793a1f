"""Test reading input tables from Parquet, catalog, JDBC and export folder sources."""

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from pulseloom.jobs.hospital_snapshot import snapshot_hospital
from pulseloom.linking.history import bed_history
from pulseloom.sources.export_folder import read_export_folder
from pulseloom.sources.hospital import HOSPITAL_SCHEMAS, HospitalTables
from pulseloom.sources.namespaces import (
    CatalogDatabase,
    JdbcSchema,
    ParquetFolder,
    SourceError,
)
from tests.support import assert_rows_equal, collect_sorted_rows, settings, write_tables


def test_missing_table_error_includes_table_name(spark, ward_folder):
    with pytest.raises(SourceError, match="Table location_visit is missing"):
        HospitalTables.read(
            spark, ParquetFolder(ward_folder, table_names={"location_visit": "gone"})
        )


def test_missing_column_error_includes_column_name(spark, ward_folder):
    pq.write_table(
        pa.table({"location_id": [1]}), f"{ward_folder}/bed_location.parquet"
    )
    with pytest.raises(
        SourceError, match="bed_location .* lacks columns: location_string"
    ):
        HospitalTables.read(spark, ward_folder)


def test_catalog_source_allows_renamed_tables_and_missing_optional_columns(spark, ward):
    table_names = {"patient_mrn": "mrn", "bed_location": "location"}
    spark.sql("CREATE DATABASE ward")
    for schema, df in zip(HOSPITAL_SCHEMAS, ward, strict=True):
        name = table_names.get(schema.name, schema.name)
        df.select(*schema.required).write.saveAsTable(f"ward.{name}")
    catalog_tables = HospitalTables.read(
        spark, CatalogDatabase("ward", table_names=table_names)
    )
    assert_rows_equal(
        bed_history(catalog_tables), collect_sorted_rows(bed_history(ward))
    )
    with pytest.raises(SourceError, match="nothing at ward.patient_mrn"):
        HospitalTables.read(spark, CatalogDatabase("ward"))


def test_jdbc_connection_error_does_not_leak_password(spark):
    # The URL and password are dummy test values.
    source = JdbcSchema("jdbc:nothing://nowhere", "ward", {"password": "made-up"})
    with pytest.raises(SourceError, match='from "ward"."patient_mrn"') as exc_info:
        HospitalTables.read(spark, source)
    assert "made-up" not in f"{exc_info.value} {source}"


def test_jdbc_reads_are_partitioned_by_id_range(spark, ward, monkeypatch):
    tables = dict(zip((schema.name for schema in HOSPITAL_SCHEMAS), ward))
    read_options = {}

    def fake_jdbc_load(_, __, options):
        name = options.get("dbtable", options.get("query")).split('"')[-2]
        if "query" in options:
            partition_column = options["query"].split('"')[1]
            return tables[name].selectExpr(
                f"min({partition_column})", f"max({partition_column})"
            )
        read_options[name] = options
        return tables[name].toDF(*map(str.upper, tables[name].columns))

    monkeypatch.setattr(JdbcSchema, "_load", fake_jdbc_load)
    overrides = {"bed_location": {"numPartitions": "2"}}
    jdbc_tables = HospitalTables.read(
        spark, JdbcSchema("jdbc:nothing:", "ward", {}, overrides, partitions=4)
    )
    assert_rows_equal(bed_history(jdbc_tables), collect_sorted_rows(bed_history(ward)))
    assert {
        name: list(options.values())[1:] for name, options in read_options.items()
    } == {
        "patient_mrn": ["MRN_ID", "1", "9", "4"],
        "hospital_visit": ["HOSPITAL_VISIT_ID", "1", "7", "4"],
        "location_visit": ["HOSPITAL_VISIT_ID", "1", "7", "4"],
        "bed_location": ["LOCATION_ID", "65", "71", "2"],
    }


def test_snapshot_overwrites_previous_snapshot(spark, ward_folder, tmp_path):
    snapshot_hospital(spark, ward_folder, f"{tmp_path}/copy")
    smaller_source = write_tables(tmp_path / "smaller", bed_location=[(1, "Z")])
    snapshot = HospitalTables.read(
        spark, snapshot_hospital(spark, smaller_source, f"{tmp_path}/copy")
    )
    assert_rows_equal(snapshot.locations, [(1, "Z")])
    assert snapshot.visits.isEmpty()


def test_snapshot_refuses_to_overwrite_its_source(spark, tmp_path):
    source = write_tables(tmp_path / "hospital")
    with pytest.raises(SourceError, match="its own source"):
        snapshot_hospital(spark, source, str(tmp_path))


def test_export_folder_preserves_line_order_across_splits(spark, tmp_path):
    files = {
        "a b+c.L%2Fmin.µ.csv": [f"line {n}" for n in range(500)],
        "b.csv": ["", 'x"\ny'],
    }
    for name, lines in files.items():
        (tmp_path / name).write_bytes("".join(f"{line}\r\n" for line in lines).encode())
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "1000"}):
        rows = collect_sorted_rows(read_export_folder(spark, str(tmp_path)))
    assert {
        name: [line for _, file_name, line in rows if file_name == name]
        for name in files
    } == files
