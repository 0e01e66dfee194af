"""Readers and writers for the inputs the jobs consume."""

from orchard.sources.tables import read_table
from orchard.sources.text import (
    read_csv_by_position,
    read_csv_with_header,
    read_libsvm,
    read_lines,
    read_tsv_with_header,
    write_csv_with_header,
    write_lines,
    write_tsv_with_header,
)

__all__ = [
    "read_table",
    "read_csv_by_position",
    "read_csv_with_header",
    "read_libsvm",
    "read_lines",
    "read_tsv_with_header",
    "write_csv_with_header",
    "write_lines",
    "write_tsv_with_header",
]
