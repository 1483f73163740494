"""Sources and sinks: line tables, text folders and key-sorted text output."""

from linetally.sources.lines import (
    LINE_TABLES,
    read_line_table,
    read_table,
    read_visible_lines,
    stream_table,
    table_path,
    visible_lines,
)

__all__ = [
    "LINE_TABLES",
    "read_line_table",
    "read_table",
    "read_visible_lines",
    "stream_table",
    "table_path",
    "visible_lines",
]
