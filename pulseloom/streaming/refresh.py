"""Refresh the hospital tables used by a streaming job when they change."""

from __future__ import annotations

from pyspark.sql import SparkSession

from pulseloom.linking.history import CachedVisitHistory
from pulseloom.linking.matching import VisitMatcher
from pulseloom.linking.visibility import create_matcher
from pulseloom.options import ExportOptions
from pulseloom.sources.hospital import HOSPITAL_SCHEMAS, HospitalTables
from pulseloom.sources.namespaces import Namespace, as_namespace


class MatcherCache:
    """Provides each micro-batch with a matcher for the current version of the hospital tables.

    The cached matcher is reused as long as all table versions are known and unchanged.
    """

    def __init__(
        self, spark: SparkSession, namespace: Namespace | str, options: ExportOptions
    ) -> None:
        self._spark = spark
        self._namespace = as_namespace(namespace)
        self._options = options
        self._versions: list[object] = []
        self._matcher: VisitMatcher | None = None

    def current(self) -> VisitMatcher:
        """Return an up-to-date matcher. Raises ``SourceError`` if a table is missing."""
        versions = [
            self._namespace.version(self._spark, schema) for schema in HOSPITAL_SCHEMAS
        ]
        if self._matcher is None or None in versions or versions != self._versions:
            hospital = HospitalTables.read(self._spark, self._namespace)
            self._matcher = create_matcher(
                hospital, self._options, CachedVisitHistory(hospital)
            )
            self._versions = versions
        return self._matcher
