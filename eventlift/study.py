"""Study parameters: the event calendar and the windows every analysis is cut by.

A study splits time at one or more event dates.  The period before the first
event is period 1; each event opens the next period and the event date itself
belongs to the period it opens.  All other windows (the 90-day baseline, the
60-day reaction window, the week anchor of the weekly ramp) are derived from
the first event unless given explicitly.
"""

from __future__ import annotations

import datetime as _dt
from dataclasses import dataclass, field


@dataclass(frozen=True)
class Study:
    """Parameters of one event study.

    ``events`` is a tuple of ``(event_date, period_name)`` pairs in date order;
    ``first_period`` names the period before the first event.  The defaults are
    the study of a competitor closing on 2025-04-01 and a new competitor
    opening on 2025-08-01.
    """

    first_period: str = "Pre-Closure"
    events: tuple[tuple[_dt.date, str], ...] = (
        (_dt.date(2025, 4, 1), "Post-Closure"),
        (_dt.date(2025, 8, 1), "Post-Opening"),
    )
    # Python/Spark weekday numbers (Monday = 0) that count as the weekend.
    weekend_days: tuple[int, ...] = (5, 6)
    baseline_days: int = 90
    reaction_days: int = 60
    trend_rows: int = 7
    # Payment types recognised by the payment mix, compared exactly.
    payment_types: tuple[str, ...] = ("CASH", "CARD", "SPLIT")
    # Amounts whose absolute value reaches this limit do not fit decimal(10,2).
    amount_limit: int = 10**8
    week_anchor_date: _dt.date | None = field(default=None)

    def __post_init__(self) -> None:
        dates = [d for d, _ in self.events]
        if not dates:
            raise ValueError("a study needs at least one event")
        if dates != sorted(dates) or len(set(dates)) != len(dates):
            raise ValueError("event dates must be distinct and in ascending order")

    @property
    def period_names(self) -> tuple[str, ...]:
        return (self.first_period,) + tuple(name for _, name in self.events)

    @property
    def first_event(self) -> _dt.date:
        return self.events[0][0]

    @property
    def second_event(self) -> _dt.date | None:
        return self.events[1][0] if len(self.events) > 1 else None

    @property
    def week_anchor(self) -> _dt.date:
        """The Monday on or before the first event, unless set explicitly."""
        if self.week_anchor_date is not None:
            return self.week_anchor_date
        e1 = self.first_event
        return e1 - _dt.timedelta(days=e1.weekday())

    @property
    def baseline_window(self) -> tuple[_dt.date, _dt.date]:
        """Half-open ``[start, end)`` window of the days before the first event."""
        e1 = self.first_event
        return e1 - _dt.timedelta(days=self.baseline_days), e1

    @property
    def reaction_window(self) -> tuple[_dt.date, _dt.date]:
        """Half-open ``[start, end)`` window of the days from the first event on."""
        e1 = self.first_event
        return e1, e1 + _dt.timedelta(days=self.reaction_days)

    @property
    def ramp_window(self) -> tuple[_dt.date, _dt.date | None]:
        """Half-open window of the period the first event opens."""
        return self.first_event, self.second_event


DEFAULT_STUDY = Study()
