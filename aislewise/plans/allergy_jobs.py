"""Allergy jobs: purchase profiles, indicator counts, verdicts and the
allergen list of flagged shoppers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from aislewise.operators import allergy
from aislewise.plans.common import Inputs
from aislewise.session import job_folder
from aislewise.sinks.files import write_batch_folder
from aislewise.sinks.outbox import send_new_alerts


def user_purchase_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Categorised purchase lines with the order's calendar day, as appended
    to a profile history."""
    history = f"{job_folder(spark, 'user_purchase_profile')}/history"
    lines = Inputs(spark, data_dir).line_categories(("product_id", "quantity"))
    write_batch_folder(allergy.user_purchase_profile(lines), history, 0)
    return spark.read.parquet(history).drop("batch_id")


def allergy_order_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Indicator lines per shopper and order."""
    return allergy.allergy_order_counts(Inputs(spark, data_dir).indicator_lines())


def allergy_verdict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Indicator line count and verdict label per shopper."""
    counts = allergy.allergy_order_counts(Inputs(spark, data_dir).indicator_lines())
    return allergy.allergy_verdict(counts)


def user_allergens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Indicator products bought by flagged shoppers."""
    lines = Inputs(spark, data_dir).indicator_lines()
    return allergy.user_allergens(lines, allergy.allergy_verdict(allergy.allergy_order_counts(lines)))


def run_allergy_job(spark: SparkSession, data_dir: str, out_dir: str, run: int = 0) -> DataFrame:
    """The allergy job end to end.

    Appends the categorised purchase lines to the profile history
    (``out_dir/user_profile``) under the number of the ``run``, so that a
    repeated run replaces its own, writes the verdicts, and writes the indicator
    products of flagged shoppers to ``out_dir/user_allergen``.  Returns the
    verdicts as written.  The indicator lines are written once and reused by
    both outputs, which cuts their lineage.
    """
    i = Inputs(spark, data_dir)
    profile = allergy.user_purchase_profile(i.line_categories(("product_id", "quantity")))
    write_batch_folder(profile, f"{out_dir}/user_profile", run)
    i.indicator_lines().write.mode("overwrite").parquet(f"{out_dir}/indicator_lines")
    lines = spark.read.parquet(f"{out_dir}/indicator_lines")
    verdict = allergy.allergy_verdict(allergy.allergy_order_counts(lines))
    verdict.write.mode("overwrite").parquet(f"{out_dir}/allergy_verdict")
    verdict = spark.read.parquet(f"{out_dir}/allergy_verdict")
    allergy.user_allergens(lines, verdict).write.mode("overwrite").parquet(f"{out_dir}/user_allergen")
    return verdict


def allergy_detection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the allergy job in a fresh folder and return the verdicts."""
    return run_allergy_job(spark, data_dir, job_folder(spark, "allergy_detection"))


def run_follow_up(spark: SparkSession, data_dir: str, outbox: str) -> DataFrame:
    """Follow up flagged shoppers and warn each once, through ``outbox``, of
    every listed allergen that they bought since their allergy showed."""
    i = Inputs(spark, data_dir)
    detected = allergy.allergy_detected(i.indicator_lines())
    later = allergy.later_allergen_lines(i.order_lines(("product_id",)), detected, i.table("allergens"))
    send_new_alerts(later, outbox)
    return allergy.allergy_follow_up(later, detected)


def allergy_follow_up(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flagged shoppers, when their allergy showed, and what listed allergens
    they bought afterwards; warnings go to a fresh outbox."""
    return run_follow_up(spark, data_dir, f"{job_folder(spark, 'allergy_follow_up')}/outbox")
