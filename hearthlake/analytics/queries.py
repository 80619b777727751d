"""Query entry points that run each report against a data directory."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession

from hearthlake.analytics import (
    addresses,
    buildings,
    living_index,
    owners,
    resolution,
    trends,
)
from hearthlake.domain import EXPORT_DATE, EXPORT_FIRST_DAY, HEAT_CATEGORY
from hearthlake.functions.codes import normalized_category
from hearthlake.plans.facts import lot_keys, requests
from hearthlake.plans.views import read_facts, read_lots, read_requests
from hearthlake.sources.tables import read_table, read_tables
from hearthlake.storage.parquet import replace_table
from hearthlake.storage.scratch import new_scratch_path


def monthly_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count monthly requests per borough and category, with year-over-year change and a trailing 12-month total."""
    return trends.compute_monthly_trend(read_requests(spark, data_dir))


def zip_daily_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find days when a zip code's request count spikes above its trailing 28-day average."""
    return trends.detect_daily_spikes(read_requests(spark, data_dir))


def open_backlog_daily(
    spark: SparkSession, data_dir: str, as_of: date = EXPORT_DATE
) -> DataFrame:
    """Count requests opened, closed and still open at the end of each day, per borough."""
    return trends.compute_open_backlog(
        read_requests(spark, data_dir), as_of - timedelta(days=1)
    )


def resolution_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact median and tail percentiles of resolution time in days, per borough and category."""
    return resolution.compute_exact_percentiles(read_requests(spark, data_dir))


def approx_resolution_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate median and tail percentiles of resolution time in hours, per zip code."""
    return resolution.compute_approx_percentiles(read_requests(spark, data_dir))


def resolution_survival(
    spark: SparkSession, data_dir: str, as_of: date = EXPORT_DATE
) -> DataFrame:
    """Estimate the probability that a request is still open after a given number of days, per category."""
    return resolution.compute_survival_curve(read_requests(spark, data_dir), as_of)


def approx_distinct_addresses(
    spark: SparkSession, data_dir: str, output_dir: str = ""
) -> DataFrame:
    """Write an address sketch per borough and month, then estimate distinct addresses for every subtotal."""
    sketches = addresses.build_address_sketches(read_requests(spark, data_dir))
    return addresses.estimate_distinct_addresses(
        replace_table(sketches, output_dir or new_scratch_path(spark, "sketches"))
    )


def heavy_hitter_addresses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find addresses that account for at least 0.1% of all requests with an address."""
    return addresses.find_heavy_hitters(read_requests(spark, data_dir))


def heat_outage_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each address's heat complaints into outage episodes."""
    complaints = read_table(spark, data_dir, "complaints")
    return addresses.sessionize_requests(
        requests(
            complaints.where(normalized_category("complaint_type") == HEAT_CATEGORY)
        )
    )


def address_lot_linkage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Link requests with no lot key from an inspection to a tax lot by fuzzy address matching."""
    return addresses.link_to_lots(
        read_facts(spark, data_dir), read_lots(spark, data_dir)
    )


def landuse_age_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute requests per 100 residential units by land use and decade built."""
    return buildings.compute_landuse_age_rates(
        read_facts(spark, data_dir), read_lots(spark, data_dir)
    )


def worst_lots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 lots by request count in each borough."""
    return buildings.worst_lots(read_facts(spark, data_dir), read_lots(spark, data_dir))


def category_cooccurrence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the co-occurrence count and lift for pairs of categories reported at the same lot in the same month."""
    return buildings.compute_category_cooccurrence(read_facts(spark, data_dir))


def repeat_complaints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find failed repairs: requests opened within 30 days after a closure for the same lot and category."""
    return buildings.find_repeat_complaints(read_facts(spark, data_dir))


def affordable_before_after(
    spark: SparkSession,
    data_dir: str,
    start_date: date = EXPORT_FIRST_DAY,
    as_of: date = EXPORT_DATE,
) -> DataFrame:
    """Count each lot's requests in the year before and the year after its first subsidised building was completed."""
    facts = read_facts(spark, data_dir)
    affordable = read_table(spark, data_dir, "affordable")
    return buildings.compare_before_after_completion(
        facts, affordable, start_date, as_of - timedelta(days=1)
    )


def inspection_priority_zones(
    spark: SparkSession, data_dir: str, as_of: date = EXPORT_DATE
) -> DataFrame:
    """Rank each borough's tax blocks by open emergencies to prioritize inspections."""
    inspections, lots = read_tables(spark, data_dir, "inspections", "lots")
    return buildings.rank_priority_zones(inspections, lot_keys(lots), as_of)


def owner_portfolios(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate request statistics across each owner's lots."""
    return owners.summarize_portfolios(
        read_facts(spark, data_dir), read_lots(spark, data_dir)
    )


def owner_name_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group spelling variants of each owner's name so that portfolios aren't split."""
    return owners.group_owner_names(read_lots(spark, data_dir))


def owner_group_portfolios(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate request statistics per owner after canonicalizing owner names."""
    return owners.summarize_portfolios(
        read_facts(spark, data_dir),
        owners.canonicalize_owner_names(read_lots(spark, data_dir)),
    )


def living_index_lots(
    spark: SparkSession, data_dir: str, as_of: date = EXPORT_DATE
) -> DataFrame:
    """Compute a livability and affordability score for every residential lot."""
    lots = read_lots(spark, data_dir, as_of)
    affordable = read_table(spark, data_dir, "affordable")
    return living_index.score_lots(read_facts(spark, data_dir), lots, affordable, as_of)


def living_index_zips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a livability and affordability score and rank for every zip code with residential units."""
    lots = read_lots(spark, data_dir)
    affordable = read_table(spark, data_dir, "affordable")
    return living_index.score_zips(read_requests(spark, data_dir), lots, affordable)
