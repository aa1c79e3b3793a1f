"""Store matched frames as typed tables, for analysis without parsing CSV."""

from __future__ import annotations

from pyspark.sql import DataFrame

from pulseloom.functions.instants import to_local_date
from pulseloom.functions.pseudonyms import Pseudonymiser
from pulseloom.sinks.tables import Table

ROW_SCHEMA = """
    message_id bigint, export_day date, csn string, mrn string, unit string, sampling_rate double,
    observation_time double, samples array<double>
"""
RESEARCH_SCHEMA = """
    message_id bigint, csn_token string, mrn_token string, source_system string, unit string,
    sampling_rate double, observed_at timestamp, samples array<double>, export_day date
"""


def write_export_rows(
    matched_df: DataFrame, output_dir: str, time_zone: str = "UTC"
) -> Table:
    """Write the six exported fields to ``<output_dir>/rows``, partitioned by day."""
    table = Table(
        matched_df.sparkSession,
        output_dir,
        "rows",
        ROW_SCHEMA,
        partition_by=("export_day",),
    )
    return table.write(
        matched_df.withColumn("export_day", to_local_date("observed_at", time_zone))
    )


def write_pseudonymised_copy(
    matched_df: DataFrame, output_dir: str, secret: str, time_zone: str = "UTC"
) -> Table:
    """Write frames to ``<output_dir>/research`` with tokenised patient and encounter numbers.

    Tokens are deterministic for a given secret, so copies from different runs can be joined. The
    bed and NHS number are dropped. Timestamps are retained, so the copy is not anonymous.
    """
    spark = matched_df.sparkSession
    pseudonymiser = Pseudonymiser(spark, secret)
    token_columns = {
        f"{id_type}_token": pseudonymiser.token(matched_df[id_type], id_type)
        for id_type in ("csn", "mrn")
    }
    table = Table(
        spark, output_dir, "research", RESEARCH_SCHEMA, partition_by=("export_day",)
    )
    export_day = to_local_date("observed_at", time_zone)
    return table.write(
        matched_df.withColumns({**token_columns, "export_day": export_day})
    )
