"""Tokenising categorical values ahead of hashing."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Java's \s without flags is exactly the ASCII white space set
# (space, tab, line feed, vertical tab, form feed, carriage return), so a
# no-break space or a full-width letter stays inside its token.
ASCII_SPACE_RUN = r"\s+"


def tokenize(value: Column) -> Column:
    """Lower-cased, non-empty tokens split at ASCII white space; null stays null."""
    parts = F.split(F.lower(value), ASCII_SPACE_RUN)
    return F.filter(parts, lambda t: t != F.lit(""))
