"""Streaming export that decodes, matches and writes messages as they arrive."""

from __future__ import annotations

from contextlib import nullcontext

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, collect_set, lit, pmod, unix_date

from pulseloom.linking.matching import VisitMatcher
from pulseloom.operators.copies import deduplicate
from pulseloom.operators.frames import LABEL_FIELDS, RAW_NUMBER_COLUMNS, parse_messages
from pulseloom.operators.sizes import materialize_join_side
from pulseloom.options import DEFAULT_OPTIONS, ExportOptions
from pulseloom.sinks.export_log import IS_EXPORTED, ExportLog, build_log_entries
from pulseloom.sinks.named_files import NamedFiles
from pulseloom.sinks.tables import LogStructuredTable, Table
from pulseloom.sources.messages import MESSAGE_COLUMNS
from pulseloom.sources.namespaces import Namespace, SourceError
from pulseloom.storage import cached, exists
from pulseloom.streaming.job import MicroBatchJob
from pulseloom.streaming.refresh import MatcherCache

# Parsed message columns required by the export.
EXPORT_INPUT_COLUMNS = (
    *MESSAGE_COLUMNS,
    "body_digest",
    "status",
    *LABEL_FIELDS,
    "observed_at",
    *RAW_NUMBER_COLUMNS,
)
# Number of day buckets. Bounds the digest partition count when bad clocks produce arbitrary dates.
_DAY_SLOTS = 512


class LiveExport(MicroBatchJob):
    """Appends each matched frame's line to its destination and quarantines all other messages.

    The hospital tables are checked before every micro-batch, so new admissions are picked up
    without a restart. Existing output is never revised here; use ``jobs.corrections`` for that.

    Args:
        hospital: namespace or path containing the four hospital tables.
        output: directory for the :class:`ExportLog` and the streaming checkpoint.
        deliver_to: optional flat directory whose named CSV files are appended to on every batch.
    """

    # Spacing between the log batch IDs of consecutive micro-batches.
    _STRIDE = 1

    def __init__(
        self,
        spark: SparkSession,
        hospital: Namespace | str,
        output: str,
        options: ExportOptions = DEFAULT_OPTIONS,
        deliver_to: str | None = None,
    ) -> None:
        super().__init__(spark, output)
        self.options = options
        self.log = ExportLog(spark, output)
        self._matchers = MatcherCache(spark, hospital, options)
        self.delivery = (
            self.log.delivery(NamedFiles(spark, deliver_to)) if deliver_to else None
        )

    def prepare(self, messages: DataFrame) -> DataFrame:
        # Fail fast on a missing table at startup rather than in the first micro-batch.
        self._matchers.current()
        if self.log.has_batch(0) and not exists(self.spark, self.progress):
            raise SourceError(
                f"The export's saved progress is missing: nothing at {self.progress}"
            )
        return parse_messages(messages).select(*EXPORT_INPUT_COLUMNS)

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        batch_id *= self._STRIDE
        if not self.log.has_batch(batch_id):
            matcher = self._matchers.current()
            with cached(batch_df) if matcher.rereads_frames else nullcontext():
                self._export(batch_df, matcher, batch_id)
        self._deliver(batch_id)

    def _export(
        self, batch_df: DataFrame, matcher: VisitMatcher, batch_id: int
    ) -> None:
        self._store(matcher.narrowed_to(batch_df).match(batch_df), batch_id)

    def _store(self, routed_df: DataFrame, batch_id: int) -> None:
        # Delivery already sorts lines by file, so skip the rebalance to avoid a second shuffle.
        entries = build_log_entries(routed_df, self.options.time_zone)
        self.log.append(batch_id, entries, rebalance=self.delivery is None)

    def _deliver(self, batch_id: int) -> None:
        if self.delivery is not None:
            prev_batch_id = (batch_id - 1) // self._STRIDE * self._STRIDE
            self.delivery.append(
                self.log.lines_of_batch(batch_id), batch_id, since=prev_batch_id
            )


class DeduplicatingExport(LiveExport):
    """A live export that deduplicates resent frames, no matter how late they arrive.

    Digests of exported bodies are stored in a table next to the log and never expire. Duplicates
    share an observation date, so lookups scan only the day buckets present in the batch.
    """

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        super().process(batch_df, batch_id)
        self._digests.add(_with_day_slot(self.log.lines_of_batch(batch_id)), batch_id)

    @property
    def _digests(self) -> LogStructuredTable:
        schema = "body_digest binary, day_slot int"
        return LogStructuredTable(
            Table(self.spark, self.output, "digests", schema, ("day_slot",))
        )

    def _store(self, routed_df: DataFrame, batch_id: int) -> None:
        with cached(build_log_entries(routed_df, self.options.time_zone)) as entries:
            exported_df = entries.where(IS_EXPORTED)
            deduplicated_df = deduplicate(exported_df, ["body_digest"], ["message_id"])
            written_digests = materialize_join_side(
                self._written(exported_df, batch_id)
            )
            new_df = deduplicated_df.join(written_digests, "body_digest", "left_anti")
            output_df = entries.where(f"NOT {IS_EXPORTED}").unionByName(new_df)
            self.log.append(batch_id, output_df, rebalance=self.delivery is None)

    def _written(self, exported_df: DataFrame, batch_id: int) -> DataFrame:
        """Return the digests in ``exported_df`` already written by prior batches or corrections."""
        known_digests = self._digests.read(batch_id)
        known_digests = known_digests.union(
            _with_day_slot(self.log.revised_lines.read()).select(*known_digests.columns)
        )
        (day_slots,) = (
            _with_day_slot(exported_df).select(collect_set("day_slot")).first()
        )
        candidate_digests = known_digests.where(col("day_slot").isin(day_slots))
        batch_digests = exported_df.select("body_digest").distinct()
        return candidate_digests.select("body_digest").join(
            batch_digests, "body_digest", "left_semi"
        )


def _with_day_slot(lines: DataFrame) -> DataFrame:
    return lines.withColumn("day_slot", pmod(unix_date("export_day"), lit(_DAY_SLOTS)))
