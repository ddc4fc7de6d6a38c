"""Footfall kept in a relational database.

Racks and categories are read from the database in parallel key ranges;
the ping facts are appended tagged with the writing batch (a rerun replaces
that batch's rows), and the daily category footfall summary is written to a
staging table and swapped in, so the job never overwrites a table it reads.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from aislewise.operators import enrich, footfall
from aislewise.plans.common import Inputs
from aislewise.sinks.jdbc import append_batch, replace_summary
from aislewise.sources.jdbc import read_jdbc


def footfall_jdbc_sync(spark: SparkSession, data_dir: str, url: str, properties: dict,
                       batch_id: int = 0, partitions: int = 4,
                       category_bounds: tuple[int, int] = (0, 1_000_000)) -> DataFrame:
    """Sync the ping log's footfall with the database; returns the summary
    read back from the database."""
    pings = Inputs(spark, data_dir).pings
    racks = read_jdbc(spark, url, "racks", properties)
    categories = read_jdbc(spark, url, "categories", properties, partition_column="category_id",
                           lower_bound=category_bounds[0], upper_bound=category_bounds[1],
                           num_partitions=partitions)
    dim = enrich.rack_category_dim(racks, categories)
    append_batch(spark, pings, url, "ping_facts", batch_id, properties)
    summary = footfall.category_footfall_daily(enrich.ping_categories(pings, dim))
    replace_summary(spark, summary, url, "daily_category_footfall", properties)
    return read_jdbc(spark, url, "daily_category_footfall", properties)
