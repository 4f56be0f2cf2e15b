"""Sources and sinks: topic records as DataFrames, batch or streaming."""

from tidemark.sources.records import (
    ARRIVAL_ORDER,
    MESSAGE_KEY,
    RECORD_COLUMNS,
    RECORD_SCHEMA,
    distinct_messages,
    read_records,
    read_table,
    table_path,
    write_records,
)

__all__ = [
    "ARRIVAL_ORDER",
    "MESSAGE_KEY",
    "RECORD_COLUMNS",
    "RECORD_SCHEMA",
    "distinct_messages",
    "read_records",
    "read_table",
    "table_path",
    "write_records",
]
