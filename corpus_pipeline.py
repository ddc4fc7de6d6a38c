"""Prepares a document corpus for training: from raw documents to tokens.

Each stage is ``(spark, docs, data_dir) -> DataFrame``; its result is written
to shared storage and read again as the next stage's documents.  Columns that a
stage doesn't need pass through all of them, and an empty table stays empty.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aislewise.llm.bpe import load_vocabulary, round_trip
from aislewise.llm.common import prepare_workers
from aislewise.llm.decontamination import find_test_items
from aislewise.llm.jobs import tokenizer_path
from aislewise.llm.language_id import fit_models, identify_language
from aislewise.llm.line_dedup import remove_repeated_lines
from aislewise.llm.simhash import keep_first_of_groups
from aislewise.session import job_folder
from aislewise.sources.tables import read_table


def apart(docs: DataFrame, operator: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """Apply ``operator`` to the columns that stages work on, and give back those
    of ``docs``.  The others are out of its sight, so names cannot clash."""
    used = [c for c in docs.columns if c in ("doc_id", "text", "n_chars")]
    rest = F.struct(F.lit(0).alias("_"), *[F.col(f"`{c}`") for c in docs.columns if c not in used])
    done = operator(docs.select(*used, rest.alias("_rest")))
    return done.select(*[F.col(c if c in used else f"_rest.`{c}`") for c in docs.columns])


def known_language(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that read like none of the corpus's languages.

    Null texts and texts without a letter have no language and go too.  Where no
    document names its language there is nothing to compare with, and all stay."""
    prepare_workers(spark)
    models = fit_models(docs)
    if not models.langs:
        return docs
    return apart(docs, lambda d: identify_language(d, models).where("accepted"))


def unique_lines(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Remove passages of three lines or more that an earlier document has.

    Every row stays; a full copy is left with an empty text, rows that repeat both
    id and text are treated alike, and null texts stay null."""
    prepare_workers(spark)
    return apart(docs, remove_repeated_lines)


def unique_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the first document of each group of near-duplicates, by ``doc_id``,
    null ids last.  Texts without a word, null ones included, are one group."""
    prepare_workers(spark)
    return keep_first_of_groups(docs)


def without_test_items(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that hold an item of the benchmark.

    Null and empty texts hold none, and an empty benchmark drops nothing."""
    prepare_workers(spark)
    benchmark = read_table(spark, data_dir, "benchmark")
    return apart(docs, lambda d: find_test_items(d, benchmark).where(F.size("item_ids") == 0))


def tokens(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Encode every text and decode it again: adds ``token_ids``, and whether
    they give back the text exactly (``lossless``).  A null text has no tokens."""
    prepare_workers(spark)
    coded = round_trip(docs, load_vocabulary(tokenizer_path()))
    return (coded.withColumn("lossless", F.col("decoded") == F.coalesce("text", F.lit("")))
            .drop("decoded"))


STAGES = [
    ("language", known_language),
    ("lines", unique_lines),
    ("near duplicates", unique_documents),
    ("benchmark", without_test_items),
    ("tokens", tokens),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table; the last one's result."""
    folder = job_folder(spark, "corpus_pipeline")
    docs = read_table(spark, data_dir, "documents")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{number}"
        stage(spark, docs, data_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
