"""Tokenising text the way the project's word count does."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def lines_of(text: Column | str) -> Column:
    """Array of the lines of a text, cut at ``\\n`` (empty lines kept)."""
    t = F.col(text) if isinstance(text, str) else text
    return F.split(t, "\n", -1)


def line_tokens(line: Column) -> Column:
    """Tokens of one line.

    Trailing spaces are removed first.  A line made only of spaces gives no
    token; any other line, including an empty one, is split at every single
    space, keeping the empty tokens between consecutive spaces.
    """
    trimmed = F.rtrim(line)
    only_spaces = (trimmed == "") & (line != "")
    return F.when(only_spaces, F.array().cast("array<string>")).otherwise(F.split(trimmed, " ", -1))


def tokenize(df: DataFrame, text_col: str = "text", out_col: str = "word") -> DataFrame:
    """One row per token of every non-null text (line by line)."""
    lines = df.where(F.col(text_col).isNotNull()).select(
        F.explode(lines_of(text_col)).alias("_line"))
    return lines.select(F.explode(line_tokens(F.col("_line"))).alias(out_col))
