"""Input tables of a data directory, plus the initial transformations shared by most queries."""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from pulseloom.linking.matching import VisitMatcher
from pulseloom.operators.frames import parse_valid_frames
from pulseloom.operators.records import with_destination
from pulseloom.signals.series import timed_frames
from pulseloom.sources import schemas
from pulseloom.sources.hospital import HospitalTables
from pulseloom.sources.messages import spread
from pulseloom.sources.namespaces import ParquetFolder


@dataclass(frozen=True)
class Inputs:
    """Lazily loaded input tables, stored at ``<data_dir>/<table>.parquet``."""

    spark: SparkSession
    data_dir: str

    def table(self, schema: schemas.TableSchema) -> DataFrame:
        """Read one raw input table."""
        return ParquetFolder(self.data_dir).read(self.spark, schema)

    @cached_property
    def hospital(self) -> HospitalTables:
        """The four hospital tables."""
        return HospitalTables.read(self.spark, self.data_dir)

    @property
    def messages(self) -> DataFrame:
        """All messages, partitioned for parallel decoding."""
        return spread(self.table(schemas.FRAME_MESSAGES))

    @property
    def frames(self) -> DataFrame:
        """The valid frames."""
        return parse_valid_frames(self.messages)

    @property
    def routed(self) -> DataFrame:
        """All message headers with their match ``status`` and matched visit, if any."""
        return VisitMatcher(self.hospital).route_headers(self.messages)

    @property
    def filed(self) -> DataFrame:
        """The headers of the matched frames with their UTC export day and file name."""
        return with_destination(self.routed.where("status = 'ok'"))

    @property
    def matched(self) -> DataFrame:
        """The frames that match a visit, including their samples."""
        return VisitMatcher(self.hospital).matched_frames(self.messages)

    @property
    def timed(self) -> DataFrame:
        """The matched frames for which per-sample timestamps can be computed."""
        return timed_frames(self.matched)
