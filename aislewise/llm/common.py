"""Helpers shared by the corpus operators."""

from __future__ import annotations

import os
import tempfile
import zipfile
from collections.abc import Iterator, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

HELD_OUT_PART = 2


def held_out(doc_id: Column | str) -> Column:
    """True for the quarter of documents kept apart from every model fit:
    those whose id, as text, has a CRC-32 that leaves 2 when divided by 4.
    A null id is never held out."""
    col = F.col(doc_id) if isinstance(doc_id, str) else doc_id
    return F.coalesce(F.crc32(col.cast("string").cast("binary")) % 4 == HELD_OUT_PART,
                      F.lit(False))


def text_slices(texts: Sequence[str], limit: int) -> Iterator[tuple[int, int]]:
    """Ranges ``(first, last + 1)`` of consecutive texts that together hold
    about ``limit`` characters, so that array work stays in small memory."""
    first, size = 0, 0
    for i, text in enumerate(texts):
        if size and size + len(text) > limit:
            yield first, i
            first, size = i, 0
        size += len(text) + 1
    if first < len(texts):
        yield first, len(texts)


def durable(df: DataFrame) -> DataFrame:
    """Compute ``df`` once and keep it in the shared checkpoint folder, so
    that later steps neither recompute it nor depend on live executors."""
    from aislewise.session import checkpoint_root

    checkpoint_root(df.sparkSession)
    return df.checkpoint()


def prepare_workers(spark: SparkSession) -> None:
    """Make the session's Python workers ready for documents.

    This package is sent to the executors, once per Spark application, so that
    they can import it wherever it is installed here.  Rows travel in batches
    of a thousand, as documents are long.
    """
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "1000")
    context = spark.sparkContext
    name = f"aislewise-{context.applicationId}.zip"
    if name in context._python_includes:
        return
    top = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
    path = os.path.join(tempfile.mkdtemp(prefix="aislewise-"), name)
    with zipfile.ZipFile(path, "w", zipfile.ZIP_DEFLATED) as out:
        for folder, _, files in os.walk(top):
            for file in sorted(files):
                if file.endswith(".py"):
                    full = os.path.join(folder, file)
                    out.write(full, os.path.relpath(full, os.path.dirname(top)))
    context.addPyFile(path)
