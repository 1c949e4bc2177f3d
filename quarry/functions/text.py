"""Tokenizers as Spark SQL expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A word: a maximal run of ASCII letters, digits, hyphen or apostrophe.
WORD_PATTERN = "[A-Za-z0-9'-]+"


def tokenize(text: Column, pattern: str = WORD_PATTERN) -> Column:
    """All maximal matches of ``pattern`` in ``text``, left to right.

    No lowercasing or stemming: ``The`` and ``the`` differ, ``--`` is a word
    and ``café`` yields ``caf``.  A null or empty text gives an empty array.
    """
    return F.coalesce(F.regexp_extract_all(text, F.lit(pattern), 0), F.array().cast("array<string>"))


def strip_whitespace(text: Column) -> Column:
    """Remove leading and trailing white space, as Unicode defines it."""
    return F.regexp_replace(text, r"(?U)\A\s+|\s+\z", "")
