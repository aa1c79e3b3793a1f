"""Reader that loads existing export files as a DataFrame of lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import col, row_number

from pulseloom.functions.csv_text import LINE_END


def read_export_folder(spark: SparkSession, export_dir: str) -> DataFrame:
    """Read a flat export directory as ``(line_id, file_name, line)`` rows.

    ``line_id`` increases within a file and is not comparable across files. Every CRLF ends a line,
    even inside quotes, because quoting is unreliable after a truncated line. Large files are read
    in parallel splits.
    """
    lines = spark.read.text(export_dir, lineSep=LINE_END).selectExpr(
        "url_decode(replace(_metadata.file_name, '+', '%2B')) AS file_name",
        "_metadata.file_block_start AS split_start",
        "monotonically_increasing_id() AS read_order",
        "value AS line",
    )
    # A split has fewer lines than bytes, so offset + row number stays below the next split's offset.
    split_window = Window.partitionBy("file_name", "split_start").orderBy("read_order")
    line_id = col("split_start") + row_number().over(split_window)
    return lines.select(line_id.alias("line_id"), "file_name", "line")
