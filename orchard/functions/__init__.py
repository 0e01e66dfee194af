"""Column expressions shared by the operators. All are built-in Spark SQL
expressions, so they run inside whole-stage code generation."""

from orchard.functions.cleaning import (
    missing_as_null,
    parse_number,
    strip_blanks,
)
from orchard.functions.hashing import unit_hash, hash_bucket

__all__ = ["missing_as_null", "parse_number", "strip_blanks", "unit_hash", "hash_bucket"]
