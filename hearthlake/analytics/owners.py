"""Reports per owner."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, isnotnull, try_divide, zeroifnull

from hearthlake.analytics.buildings import with_request_stats
from hearthlake.operators.components import with_component
from hearthlake.operators.joins import skew_join, with_group_aggregates
from hearthlake.operators.ordered import with_rank
from hearthlake.operators.spelling import one_edit_links
from hearthlake.storage.scratch import materialize


def summarize_portfolios(facts: DataFrame, lots: DataFrame) -> DataFrame:
    """Aggregate lots, residential units and request statistics per owner, ranked by request count."""
    lot_stats = with_request_stats(lots.where(isnotnull("owner_name")), facts)
    portfolios = lot_stats.groupBy("owner_name").agg(
        count("*").alias("lot_count"),
        F.sum(zeroifnull("units")).alias("units"),
        F.sum("requests").alias("requests"),
        try_divide(F.sum("requests"), F.sum("units")).alias("requests_per_unit"),
        try_divide(F.sum("days"), F.sum("resolved")).alias("mean_resolution_time"),
    )
    return with_rank(portfolios, "requests", "owner_rank")


def _cluster_owner_names(lots: DataFrame) -> DataFrame:
    names = materialize(
        lots.where(isnotnull("owner_name"))
        .groupBy("owner_name")
        .agg(count("*").alias("lots"))
    )
    return with_component(
        names, "owner_name", one_edit_links(names.select("owner_name")), "group_name"
    )


def group_owner_names(lots: DataFrame) -> DataFrame:
    """Group owner names into connected components linked at edit distance 1, each labelled by its smallest name."""
    size_aggs = (count("*").alias("group_names"), F.sum("lots").alias("group_lots"))
    with_sizes = with_group_aggregates(
        _cluster_owner_names(lots), ["group_name"], *size_aggs
    )
    return with_sizes.select("owner_name", "group_name", "group_names", "group_lots")


def canonicalize_owner_names(lots: DataFrame) -> DataFrame:
    """Replace each lot's `owner_name` with its canonical group name, as defined by `group_owner_names`."""
    lots = materialize(lots)
    renamed = skew_join(lots, _cluster_owner_names(lots), ["owner_name"]).withColumn(
        "owner_name", col("group_name")
    )
    return renamed.select(*lots.columns)
