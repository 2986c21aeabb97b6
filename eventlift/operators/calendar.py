"""The event calendar: one current record per shop and event number.

Staff enter event records by hand; a later record for the same shop and event
number corrects an earlier one, and records are sometimes entered twice.  The
current record is the one with the latest ``recorded_at``, ties to the highest
``event_id``.  Choosing it is a max-by aggregate, which is associative,
commutative and idempotent: merging batches of records in any order, or the
same batch twice, gives the same calendar.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

CALENDAR_KEY = ("store_id", "event_seq")
CALENDAR_COLUMNS = (
    "store_id",
    "event_seq",
    "event_id",
    "event_date",
    "event_kind",
    "period_name",
    "recorded_at",
    "note",
)


def event_calendar(store_events: DataFrame) -> DataFrame:
    """One row per (store_id, event_seq) with the values of its current record."""
    payload = F.struct(*[c for c in CALENDAR_COLUMNS if c not in CALENDAR_KEY])
    rank = F.struct("recorded_at", "event_id")
    current = store_events.groupBy(*CALENDAR_KEY).agg(F.max_by(payload, rank).alias("r"))
    return current.select(*[F.col(c) if c in CALENDAR_KEY else F.col(f"r.{c}").alias(c) for c in CALENDAR_COLUMNS])


def merge_event_calendar(existing: DataFrame, records: DataFrame) -> DataFrame:
    """Merge new records into an existing calendar: new pairs are inserted, a pair is replaced only by a later record."""
    cols = list(CALENDAR_COLUMNS)
    return event_calendar(existing.select(*cols).unionByName(records.select(*cols)))
