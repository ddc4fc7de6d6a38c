"""Jobs over a folder of tables: each takes ``(spark, data_dir)`` and applies
one corpus operator to a whole table."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aislewise.llm.bpe import load_vocabulary, round_trip
from aislewise.llm.common import durable, held_out, prepare_workers
from aislewise.llm.credentials import find_secrets, span_list
from aislewise.llm.decontamination import find_test_items
from aislewise.llm.language_id import fit_models, identify_language
from aislewise.llm.lexical_search import rank_documents
from aislewise.llm.line_dedup import remove_repeated_lines
from aislewise.llm.passages import remove_repeated_passages
from aislewise.llm.quality import document_statistics, fit_quality, score_quality
from aislewise.llm.simhash import near_duplicates
from aislewise.llm.toxicity import fit_toxicity, score_toxicity
from aislewise.llm.vector_search import nearest_vectors
from aislewise.sources.tables import read_table

TOKENIZER_FILE = "byte_bpe_50k.json"


def tokenizer_path(folder: str | None = None) -> str:
    """The byte-level BPE file in ``folder``, by default ``TOKENIZER_DIR``."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    prepare_workers(spark)
    return read_table(spark, data_dir, name)


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language of every document, learned from those not held out."""
    docs = _table(spark, data_dir, "documents")
    models = fit_models(docs.where(~held_out("doc_id")))
    return identify_language(docs.select("doc_id", held_out("doc_id").alias("held_out"), "text"),
                             models).drop("text")


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document without later occurrences of repeated line windows."""
    docs = _table(spark, data_dir, "documents").select("doc_id", "text")
    return remove_repeated_lines(docs)


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    return near_duplicates(_table(spark, data_dir, "documents"))


def token_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token count and digests of the ids and of the decoded text of every
    document, to compare tokenized corpora without storing them twice."""
    docs = _table(spark, data_dir, "documents").select("doc_id", "text")
    coded = round_trip(docs, load_vocabulary(tokenizer_path()))
    return coded.select("doc_id", F.size("token_ids").cast("long").alias("n_tokens"),
                        F.sha2(F.array_join("token_ids", ","), 256).alias("ids_sha256"),
                        F.sha2("decoded", 256).alias("decoded_sha256"))


def documents_with_test_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each benchmark item found in a document, with its alignment score."""
    found = find_test_items(_table(spark, data_dir, "documents").select("doc_id", "text"),
                            _table(spark, data_dir, "benchmark"))
    return (found.select("doc_id", F.explode(F.arrays_zip("item_ids", "scores")).alias("found"))
            .select("doc_id", F.col("found.item_ids").alias("item_id"),
                    F.col("found.scores").alias("score")))


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five nearest other embeddings of every fiftieth one."""
    return nearest_vectors(_table(spark, data_dir, "embeddings"), F.col("vec_id") % 50 == 0)


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number and places of credentials in every document."""
    docs = _table(spark, data_dir, "documents").select("doc_id", "text")
    found = find_secrets(docs)

    def number(kind: str):
        same = F.filter("secrets", lambda s: s["kind"] == kind)
        return F.size(same).cast("long").alias(f"n_{kind}")

    known = F.filter("secrets", lambda s: s["kind"] != "novel")
    return found.select("doc_id", number("assign"), number("access"), number("hex"),
                        F.sha2(span_list(known), 256).alias("base_sha256"),
                        span_list(F.col("secrets")).alias("spans"))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality score of every document, learned from those not held out."""
    docs = _table(spark, data_dir, "documents").select("doc_id", "text", held_out("doc_id").alias("held_out"))
    measured = durable(document_statistics(docs).drop("text"))
    model = fit_quality(measured, _table(spark, data_dir, "labels").where(~held_out("doc_id")))
    return score_quality(measured, model).withColumn("predicted", (F.col("score") >= 0.7).cast("int"))


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity score of every document, learned from those not held out."""
    docs = _table(spark, data_dir, "documents").select("doc_id", "text", held_out("doc_id").alias("held_out"))
    model = fit_toxicity(docs, _table(spark, data_dir, "labels").where(~held_out("doc_id")))
    return (score_toxicity(docs, model).drop("text")
            .withColumn("predicted", (F.col("score") >= 0.3).cast("int")))


def deduplicated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """What remains of every document without passages found elsewhere."""
    cut = remove_repeated_passages(_table(spark, data_dir, "documents"))
    return cut.select("doc_id", "n_bytes", "n_removed", "n_spans",
                      F.sha2("kept", 256).alias("kept_sha256"))


def documents_like_test_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 50 documents that match each benchmark item best, to look for
    sources and rewritten copies by hand."""
    return rank_documents(_table(spark, data_dir, "documents"), _table(spark, data_dir, "benchmark"))
