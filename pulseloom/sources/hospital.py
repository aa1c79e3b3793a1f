"""The four hospital tables that link visits to beds."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, replace
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from pulseloom.sources import schemas
from pulseloom.sources.namespaces import Namespace, as_namespace
from pulseloom.tuning import MAX_FULL_HISTORY_STAYS

HOSPITAL_SCHEMAS = (
    schemas.PATIENT_MRN,
    schemas.HOSPITAL_VISIT,
    schemas.LOCATION_VISIT,
    schemas.BED_LOCATION,
)


@dataclass(frozen=True)
class HospitalTables:
    """DataFrames for patients, hospital visits, location stays and bed locations."""

    patients: DataFrame
    visits: DataFrame
    stays: DataFrame
    locations: DataFrame

    @classmethod
    def read(cls, spark: SparkSession, source: Namespace | str) -> HospitalTables:
        """Read the current tables from ``source``. Raises ``SourceError`` if any is missing."""
        namespace = as_namespace(source)
        return cls(*(namespace.read(spark, schema) for schema in HOSPITAL_SCHEMAS))

    def __iter__(self) -> Iterator[DataFrame]:
        """Iterate over the tables in :data:`HOSPITAL_SCHEMAS` order."""
        return iter((self.patients, self.visits, self.stays, self.locations))

    @cached_property
    def is_large(self) -> bool:
        """Whether the stay count exceeds the limit for joining and preparing the full history."""
        # Unlike count(), this short-circuits as soon as the limit is exceeded.
        return not self.stays.offset(
            MAX_FULL_HISTORY_STAYS.of(self.stays.sparkSession)
        ).isEmpty()

    def at_beds(self, df: DataFrame) -> HospitalTables:
        """Filter locations to the beds in ``df``. This is selective, as few beds have a monitor."""
        beds = df.select("location_string").distinct()
        return replace(
            self, locations=self.locations.join(beds, "location_string", "left_semi")
        )
