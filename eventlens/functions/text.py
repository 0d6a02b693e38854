"""Text expressions: blank-separated tokens, whole numbers and alert wording."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

WHOLE_NUMBER = r"^-?[0-9]+$"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def split_tokens(line, sep: str = " ") -> Column:
    """Split at every single separator, keeping inner empty tokens and dropping trailing ones.

    A line of nothing but separators, the empty line included, gives an empty list.
    """
    stripped = F.regexp_replace(_col(line), "[" + sep + "]+$", "")
    return F.when(stripped == "", F.array().cast("array<string>")).otherwise(
        F.split(stripped, "[" + sep + "]", -1)
    )


def split_fields(line, sep: str = ",") -> Column:
    """Split a delimited line into all its fields, trailing empty ones included (no quoting)."""
    return F.split(_col(line), "[" + sep + "]", -1)


def token(tokens, i: int) -> Column:
    """The i-th token (0-based), or NULL when the list is shorter."""
    return F.get(_col(tokens), i)


def whole_number(text, type_name: str = "long") -> Column:
    """Text as a whole number (optional '-', digits, in range), else NULL."""
    t = _col(text)
    return F.when(t.rlike(WHOLE_NUMBER), t.try_cast(type_name))


def empty_as_null(text) -> Column:
    """The empty string read as NULL."""
    t = _col(text)
    return F.when(t != "", t)


def alert_message(template: str, *cols) -> Column:
    """Warning text from a ``printf`` template and column values."""
    return F.format_string(template, *[_col(c) for c in cols])
