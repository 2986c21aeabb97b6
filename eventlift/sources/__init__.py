"""Sources and sinks: Parquet tables, CSV exports and shared storage."""

from eventlift.sources.tables import (
    export_batches,
    pos_export,
    read_table,
    store_events,
    stores,
    table_path,
)

__all__ = ["export_batches", "pos_export", "read_table", "store_events", "stores", "table_path"]
