"""Options that control how frames are matched to patients and assigned to export files."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import timedelta
from zoneinfo import ZoneInfo, ZoneInfoNotFoundError

DEFAULT_LOOKBACK = timedelta(weeks=52)


@dataclass(frozen=True)
class ExportOptions:
    """Settings shared by the backfill, the live export and their corrections.

    Attributes:
        lookback: how long before an observation a visit may have started and still match it.
        time_zone: the time zone that defines the day boundary for daily export files.
        as_received: match each message only against hospital rows whose ``stored_from`` is not
            after its ``received_at``, so that a delayed run or a rerun reproduces the live result.
    """

    lookback: timedelta = DEFAULT_LOOKBACK
    time_zone: str = "UTC"
    as_received: bool = False

    def __post_init__(self) -> None:
        if self.lookback < timedelta(0) or self.lookback.microseconds:
            raise ValueError(
                f"lookback must be zero or more whole seconds, not {self.lookback}"
            )
        try:
            ZoneInfo(self.time_zone)
        except ZoneInfoNotFoundError as error:
            raise ValueError(f"unknown time zone {self.time_zone!r}") from error


DEFAULT_OPTIONS = ExportOptions()
