"""Small export tables built inside tests."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from eventlift.sources.schemas import POS_EXPORT

LOADED = dt.datetime(2026, 1, 1, 12, 0, 0)


def export_rows(spark, rows, store_id: int = 1):
    """Rows of (date_text, bill_no, sales_type, gross, gst, total) as export lines of one shop and file."""
    data = []
    for i, (date_text, bill_no, sales_type, gross, gst, total) in enumerate(rows, start=1):
        data.append(
            (
                store_id,
                1,
                i,
                date_text,
                bill_no,
                None,
                sales_type,
                None if gross is None else Decimal(str(gross)),
                None if gst is None else Decimal(str(gst)),
                None if total is None else Decimal(str(total)),
                LOADED,
            )
        )
    return spark.createDataFrame(data, POS_EXPORT)


def iso_to_day_first(iso: str) -> str:
    y, m, d = iso.split("-")
    return f"{d}-{m}-{y}"
