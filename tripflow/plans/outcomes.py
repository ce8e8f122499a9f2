"""Per-month load outcomes and the error raised for incomplete loads."""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from dataclasses import dataclass
from enum import StrEnum

from tripflow.feeds import FeedMonth


class LoadStatus(StrEnum):
    LOADED = "loaded"
    MISSING = "missing"  # No file was delivered.
    REFUSED = "refused"  # The file has too many bad records or a column type conflict.
    FAILED = "failed"  # The file could not be read.


@dataclass(frozen=True)
class LoadOutcome:
    """The result of loading one delivery. Only a ``LOADED`` delivery changes the month's data."""

    month: FeedMonth
    status: LoadStatus
    revision: int | None = None
    record_count: int | None = None
    bad_records: int | None = None

    def __str__(self) -> str:
        summary = f"{self.month.table_name}: {self.status}"
        if self.record_count is None:
            return summary
        return f"{summary}, {self.bad_records} of {self.record_count} records bad"


class IncompleteLoadError(RuntimeError):
    """Raised when some months were not loaded. The other months are unaffected."""

    def __init__(self, reasons: Mapping[FeedMonth, str]) -> None:
        super().__init__(
            "; ".join(
                f"{month.table_name}: {reason}" for month, reason in reasons.items()
            )
        )
        self.reasons = dict(reasons)


def require_loaded(outcomes: Iterable[LoadOutcome]) -> None:
    """Raise ``IncompleteLoadError`` unless every month was loaded."""
    if reasons := {
        o.month: o.status for o in outcomes if o.status != LoadStatus.LOADED
    }:
        raise IncompleteLoadError(reasons)


def require_readable(outcomes: Iterable[LoadOutcome]) -> None:
    """Raise ``IncompleteLoadError`` for unreadable files, which may load on a retry."""
    require_loaded(
        outcome for outcome in outcomes if outcome.status == LoadStatus.FAILED
    )
