"""Normalization helpers for manually entered text."""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql import functions as F

from holdfast.functions.columns import ColumnOrName


def ascii_lower(text: ColumnOrName) -> Column:
    """Lowercase only A-Z, so that non-ASCII letters cannot end up matching an ASCII keyword.

    ``translate`` does a lookup per character, so it is only used for strings with non-ASCII characters.
    """
    is_ascii = F.octet_length(text) == F.length(text)
    return F.when(is_ascii, F.lower(text)).otherwise(
        F.translate(text, ascii_uppercase, ascii_lowercase)
    )


def strip_quotes(text: ColumnOrName) -> Column:
    """Strip surrounding spaces, then double quotes, then single quotes."""
    return F.btrim(F.btrim(F.trim(text), F.lit('"')), F.lit("'"))
