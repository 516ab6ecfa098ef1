"""Text tokenization and formatting."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def tokens(line: Column) -> Column:
    """Split a line on single spaces.

    Trailing empty tokens are dropped; leading and interior ones are kept. An empty line yields one empty token, and
    a line containing only spaces yields an empty array.
    """
    trimmed = F.rtrim(line)
    return F.when((trimmed != "") | (line == ""), F.split(trimmed, " ")).otherwise(
        F.array().cast("array<string>")
    )


def leading_token(line: Column) -> Column:
    """Return the text before the first space, or the whole line if it has no space."""
    return F.substring_index(line, " ", 1)


def format_line(values: Sequence[Column], label: str | None = None) -> Column:
    """Join values with commas after an optional ``label> `` prefix. Nulls become "null", line breaks become spaces."""
    text = F.concat_ws(
        ",", *[F.coalesce(value.cast("string"), F.lit("null")) for value in values]
    )
    prefix = "" if label is None else f"{label}> "
    return F.concat(F.lit(prefix), F.translate(text, "\r\n", "  "))
