"""Schema definitions for all input tables."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field


@dataclass(frozen=True)
class TableSchema:
    """A table's name and column types. Optional columns missing from a source are read as null."""

    name: str
    required: Mapping[str, str]
    optional: Mapping[str, str] = field(default_factory=dict)

    @property
    def columns(self) -> dict[str, str]:
        """Mapping of column name to data type, with required columns first."""
        return {**self.required, **self.optional}

    @property
    def ddl(self) -> str:
        """The schema as a Spark DDL string."""
        return ", ".join(
            f"{name} {data_type}" for name, data_type in self.columns.items()
        )


FRAME_MESSAGES = TableSchema(
    "frame_messages",
    {
        "message_id": "bigint",
        "received_at": "timestamp",
        "gateway": "string",
        "body": "string",
    },
)
PATIENT_MRN = TableSchema(
    "patient_mrn", {"mrn_id": "bigint", "mrn": "string", "nhs_number": "string"}
)
HOSPITAL_VISIT = TableSchema(
    "hospital_visit",
    {
        "hospital_visit_id": "bigint",
        "mrn_id": "bigint",
        "encounter": "string",
        "valid_from": "timestamp",
    },
    {"stored_from": "timestamp"},
)
LOCATION_VISIT = TableSchema(
    "location_visit",
    {"hospital_visit_id": "bigint", "location_id": "bigint"},
    {
        "admitted_at": "timestamp",
        "discharged_at": "timestamp",
        "stored_from": "timestamp",
    },
)
BED_LOCATION = TableSchema(
    "bed_location", {"location_id": "bigint", "location_string": "string"}
)
BED_LOOKUPS = TableSchema(
    "bed_lookups",
    {
        "lookup_id": "bigint",
        "location_string": "string",
        "window_start": "timestamp",
        "window_end": "timestamp",
    },
)
PRIOR_EXPORTS = TableSchema(
    "prior_exports", {"line_id": "bigint", "file_name": "string", "line": "string"}
)
FRAME_REVIEWS = TableSchema(
    "frame_reviews", {"review_id": "bigint", "message_id": "bigint", "label": "string"}
)
