"""Store the export as a headerless CSV dataset partitioned by day and destination.

Each record has nine fields: the destination file name, the line number in that file and the message
id, followed by the six fields of the exported line. Records are stored in arrival order under
``export_day=<day>/destination=<key>/``. The partition key is the SHA-256 of the file name, so names
of any length and content are safe.
"""

from __future__ import annotations

import hashlib
from dataclasses import dataclass
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, concat, concat_ws, expr, lit, sha2, substring

from pulseloom.functions.csv_text import EXPORT_FIELDS, encode_csv_field
from pulseloom.operators.ordered import OrderedGroups
from pulseloom.session import setting, shuffle_parallelism
from pulseloom.sinks import file_tasks
from pulseloom.storage import qualify_path

MAX_VERBATIM_KEY_LENGTH = 64
_LISTING_PARALLELISM_SETTING = (
    "spark.sql.sources.parallelPartitionDiscovery.parallelism"
)
_PARTITION_COLUMNS = ("export_day", "destination")
_SCHEMA = ", ".join(
    [
        "file_name string",
        "line_no bigint",
        "message_id bigint",
        *(f"{field} string" for field in EXPORT_FIELDS),
        "export_day date",
        "destination string",
    ]
)
_CSV_OPTIONS = {"escape": '"', "multiLine": "true", "lineSep": "\n", "mode": "FAILFAST"}


@dataclass(frozen=True)
class CsvDataset:
    """Reader and writer for the partitioned CSV dataset at ``<folder>/csv``."""

    spark: SparkSession
    folder: str

    @property
    def path(self) -> str:
        """Root directory of the dataset, containing the day partitions."""
        return f"{self.folder}/csv"

    def write(
        self, records: DataFrame, key_digits: int = MAX_VERBATIM_KEY_LENGTH
    ) -> None:
        """Overwrite the dataset with the export ``records``, which are read several times.

        Each destination has its own partition, and large ones are written by multiple tasks as
        consecutive part files. With fewer ``key_digits``, small destinations share larger files.
        """
        partition_key = substring(sha2("file_name", 256), 1, key_digits).alias(
            "destination"
        )
        keyed_records = records.select(
            "export_day", partition_key, "file_name", "message_id", "line"
        )
        file_groups = OrderedGroups.of(
            keyed_records,
            [*_PARTITION_COLUMNS, "file_name"],
            ["message_id"],
            stored=True,
        )
        csv_row = concat_ws(
            ",", encode_csv_field(col("file_name")), "line_no", "message_id", "line"
        )
        numbered_records = file_groups.in_ranges().numbered("line_no")
        sorted_records = numbered_records.sortWithinPartitions(
            *file_groups.keys, *file_groups.order
        )
        # Even with no rows left to write, Spark overwrites the directory and adds the success marker.
        (
            self._bypassing_hadoop(
                sorted_records.select(*_PARTITION_COLUMNS, csv_row.alias("text"))
            )
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "static")
            .partitionBy(*_PARTITION_COLUMNS)
            .text(self.path)
        )

    def _bypassing_hadoop(self, text_df: DataFrame) -> DataFrame:
        """Return the rows for Spark's writer, bypassing Hadoop on a mounted file system.

        On a mounted file system, evaluating the result writes all rows directly and yields none.
        Hadoop would spawn a process to set the permissions of every directory, part file and
        checksum, which takes far longer than writing a destination's lines.
        """
        path = qualify_path(self.spark, self.path)
        if not file_tasks.is_mounted(path):
            return text_df
        partition_dir = concat_ws(
            "/",
            *(
                expr(f"'{column}=' || string({column})")
                for column in _PARTITION_COLUMNS
            ),
        )
        line_bytes = concat("text", lit(_CSV_OPTIONS["lineSep"])).cast("binary")
        output_df = text_df.select(
            partition_dir.alias("subfolder"), line_bytes.alias("text")
        )
        return output_df.mapInArrow(
            partial(file_tasks.write_parts, folder_path=path), text_df.schema
        )

    def read(self, day: date | None = None, file_name: str | None = None) -> DataFrame:
        """Read records with export fields as strings, pruning partitions by day and file name."""
        # By default, partition discovery would launch one listing task per directory.
        with setting(
            self.spark, _LISTING_PARALLELISM_SETTING, shuffle_parallelism(self.spark)
        ):
            records = (
                self.spark.read.schema(_SCHEMA).options(**_CSV_OPTIONS).csv(self.path)
            )
        if day is not None:
            records = records.where(col("export_day") == day)
        if file_name is not None:
            digest = hashlib.sha256(file_name.encode()).hexdigest()
            records = records.where(
                lit(file_name).startswith(col("export_day").cast("string"))
                & lit(digest).startswith(col("destination"))
                & (col("file_name") == file_name)
            )
        return records.drop("destination").fillna("", list(EXPORT_FIELDS))
