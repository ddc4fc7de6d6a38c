"""Removal of repeated passages of three lines or more."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WINDOW = 3


def _lines(text: Column) -> Column:
    return F.split(text, "\n")


def line_windows(docs: DataFrame) -> DataFrame:
    """A row for each run of three consecutive lines: two independent hashes
    of the lines without outer white space, the document and the position."""
    lines = F.transform(_lines(F.col("text")), lambda x: F.btrim(x, F.lit(" \t\r\f\v")))
    starts = F.when(F.size("lines") >= WINDOW, F.sequence(F.lit(0), F.size("lines") - WINDOW))

    def hashes(at: Column) -> Column:
        own = [F.get("lines", at + i) for i in range(WINDOW)]
        return F.struct(F.xxhash64(*own).alias("h1"), F.xxhash64(F.lit(1), *reversed(own)).alias("h2"))

    return (docs.where("text is not null")
            .select("doc_id", F.xxhash64("text").alias("version"), lines.alias("lines"))
            .select("doc_id", "version", F.posexplode(F.transform(starts, hashes)).alias("at", "h"))
            .select("h.h1", "h.h2", F.struct("doc_id", "version", "at").alias("place")))


def repeated_lines(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``version`` (hash of the text) and ``covered``: the
    positions of all lines inside a later occurrence of a three-line window."""
    windows = line_windows(docs)
    repeated = (windows.groupBy("h1", "h2")
                .agg(F.min("place").alias("first"), F.max("place").alias("last"))
                .where("first != last").select("h1", "h2", "first"))
    later = windows.join(repeated, ["h1", "h2"]).where("place != first").select("place.*")
    return (later.groupBy("doc_id", "version").agg(F.collect_set("at").alias("starts"))
            .select("doc_id", "version", F.array_distinct(F.flatten(F.transform(
                "starts", lambda s: F.array(*[s + i for i in range(WINDOW)])))).alias("covered")))


def remove_repeated_lines(docs: DataFrame) -> DataFrame:
    """``docs`` without the later occurrences of repeated three-line windows,
    with ``n_lines`` and ``n_removed`` added.

    Three consecutive lines that occur more than once anywhere, compared
    without outer white space, stay where they come first (by ``doc_id``, then
    position); every line covered by a later occurrence goes.  Windows overlap,
    so longer passages go as a whole.  Every row stays, a full copy with an
    empty text.  Null texts and texts of fewer than three lines are unchanged;
    rows that repeat both id and text count as one document and are treated
    alike; a null id comes before all others.  A column ``n_chars``, where there is one,
    is set anew for changed texts.  Other columns pass through.
    """
    found = repeated_lines(docs).select(F.col("doc_id").alias("_id"), F.col("version").alias("_version"),
                                        F.col("covered").alias("_covered"))
    joined = docs.join(found, F.col("doc_id").eqNullSafe(F.col("_id"))
                       & (F.xxhash64("text") == F.col("_version")), "left")
    lines = _lines(F.col("text"))
    left = F.array_except(F.sequence(F.lit(0), F.size(lines) - 1), F.col("_covered"))
    rest = F.array_join(F.transform(left, lambda i: F.get(lines, i)), "\n")
    changed = F.col("_covered").isNotNull()
    out = {c: F.col(f"`{c}`") for c in docs.columns if c not in ("n_lines", "n_removed")}
    out["text"] = F.when(changed, rest).otherwise(F.col("text"))
    if "n_chars" in out:
        kind = docs.schema["n_chars"].dataType
        out["n_chars"] = F.when(changed, F.length(rest).cast(kind)).otherwise(F.col("n_chars"))
    out["n_lines"] = F.coalesce(F.size(lines), F.lit(0)).cast("long")
    out["n_removed"] = F.coalesce(F.size("_covered"), F.lit(0)).cast("long")
    return joined.select(*[col.alias(name) for name, col in out.items()])
