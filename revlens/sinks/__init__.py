"""Table writers: append by name, replace, replace partitions, write-if-empty."""

from revlens.sinks.tables import (
    TableNotEmpty,
    align_to_table,
    read_stored,
    stringify_temporal,
    table_exists,
    write_table,
)

__all__ = [
    "TableNotEmpty",
    "align_to_table",
    "read_stored",
    "stringify_temporal",
    "table_exists",
    "write_table",
]
