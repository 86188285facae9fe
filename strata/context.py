"""Run context: the clock and identity of one pipeline run.

Every time-dependent rule (tenure, recency, dormancy, freshness) reads ``as_of`` or
``now`` from here instead of the wall clock, so a run can be replayed exactly.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from datetime import date, datetime

# Default clock: the day after the last business date the feeds cover.
DEFAULT_AS_OF = date(2025, 1, 1)
DEFAULT_NOW = datetime(2025, 1, 1, 0, 0, 0)
DEFAULT_RUN_ID = "run-20250101T000000"


@dataclass(frozen=True)
class RunContext:
    """Parameters shared by the steps of one run."""

    as_of: date = DEFAULT_AS_OF
    now: datetime = DEFAULT_NOW
    run_id: str = DEFAULT_RUN_ID
    extra: dict = field(default_factory=dict)

    @classmethod
    def at(cls, now: datetime, run_id: str | None = None) -> "RunContext":
        """A context whose business date is the date of ``now``."""
        rid = run_id or "run-" + now.strftime("%Y%m%dT%H%M%S")
        return cls(as_of=now.date(), now=now, run_id=rid)
