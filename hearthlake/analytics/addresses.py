"""Address-level reports, keyed by zip code and normalized street address."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    count,
    floor,
    get,
    grouping_id,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    isnull,
    lag,
    left,
    length,
    lit,
    substring_index,
    trunc,
    unix_seconds,
    when,
    xxhash64,
)

from hearthlake.functions.codes import decode
from hearthlake.functions.measures import hours
from hearthlake.operators.joins import skew_join
from hearthlake.operators.picking import first_per_key
from hearthlake.operators.spelling import fuzzy_match
from hearthlake.storage.scratch import materialize, materialize_all

ADDRESS = ["zip", "address"]

# 2^14 registers: 8 KB per sketch and a standard error of 0.8%.
HLL_LG_CONFIG_K = 14

# Maps the street type abbreviations found in requests to the full forms used in the lot register.
STREET_TYPES = {
    "ST": "STREET",
    "AVE": "AVENUE",
    "RD": "ROAD",
    "PL": "PLACE",
    "BLVD": "BOULEVARD",
    "LN": "LANE",
}


def build_address_sketches(requests: DataFrame) -> DataFrame:
    """Return the request count and a HyperLogLog sketch of addresses per borough and month."""
    return (
        requests.dropna(subset=[*ADDRESS, "created_at"])
        .groupBy("borough", trunc("created_at", "month").alias("month_start"))
        .agg(
            count("*").alias("requests"),
            hll_sketch_agg(xxhash64(*ADDRESS), HLL_LG_CONFIG_K).alias("sketch"),
        )
    )


def estimate_distinct_addresses(sketches: DataFrame) -> DataFrame:
    """Estimate distinct addresses per borough and month, with all subtotals, from `build_address_sketches` output."""
    grains = lit(["borough_month", "borough", "month", "all"])
    totals = sketches.cube("borough", "month_start").agg(
        get(grains, grouping_id().cast("int")).alias("grain"),
        F.sum("requests").alias("requests"),
        hll_sketch_estimate(hll_union_agg("sketch")).alias("addresses"),
    )
    return totals.select("grain", "borough", "month_start", "requests", "addresses")


def find_heavy_hitters(requests: DataFrame, threshold_divisor: int = 1000) -> DataFrame:
    """Return addresses that account for at least 1 / `threshold_divisor` of all requests with an address.

    Counts are exact. Partial aggregation reduces hot keys the most, and the remaining shuffle costs
    less than the upstream deduplication, so a sketch would save little.
    """
    counts = materialize(
        requests.dropna(subset=ADDRESS)
        .groupBy(*ADDRESS)
        .agg(count("*").alias("estimated_requests"))
    )
    with_total = counts.withColumn(
        "total_requests", counts.agg(F.sum("estimated_requests")).scalar()
    )
    return with_total.where(
        col("estimated_requests") * threshold_divisor >= col("total_requests")
    )


def sessionize_requests(requests: DataFrame, max_gap_hours: int = 48) -> DataFrame:
    """Group each address's requests into episodes, starting a new one after a gap longer than `max_gap_hours`.

    Requests are pre-aggregated into time buckets of `max_gap_hours`, since requests in one bucket always
    share an episode. The window functions then process one row per bucket, even for a heavily skewed address.
    """
    time_bucket = floor(unix_seconds("created_at") / (3600 * max_gap_hours))
    buckets = (
        requests.dropna(subset=[*ADDRESS, "created_at"])
        .groupBy(*ADDRESS, time_bucket.alias("span"))
        .agg(
            F.min("created_at").alias("first_at"),
            F.max("created_at").alias("last_at"),
            count("*").alias("requests"),
        )
    )
    address_window = Window.partitionBy(*ADDRESS).orderBy("span")
    is_same_episode = col("first_at") <= lag("last_at").over(address_window) + hours(
        max_gap_hours
    )
    return (
        buckets.withColumn("starts", when(is_same_episode, 0).otherwise(1))
        .withColumn("episode_no", F.sum("starts").over(address_window).cast("int"))
        .groupBy(*ADDRESS, "episode_no")
        .agg(
            F.min("first_at").alias("started_at"),
            F.max("last_at").alias("ended_at"),
            F.sum("requests").alias("requests"),
        )
    )


def _normalize_addresses(df: DataFrame, key_col: str, output_col: str) -> DataFrame:
    """Return the key, zip code, house number and full address with its street type abbreviation expanded."""
    last_word = substring_index("address", " ", -1)
    prefix = left("address", length("address") - length(last_word))
    expanded_address = concat(prefix, decode(last_word, STREET_TYPES, last_word)).alias(
        output_col
    )
    addresses = df.dropna(subset=ADDRESS).select(key_col, "zip", expanded_address)
    return addresses.withColumn("house", substring_index(output_col, " ", 1))


def link_to_lots(facts: DataFrame, lots: DataFrame, max_edits: int = 2) -> DataFrame:
    """Fuzzy-match requests with no lot key from an inspection to the lot with the closest address by edit distance.

    Candidates are blocked on zip code and house number. Ties resolve to the smallest lot key and are counted
    in `tied_lots`. Each distinct address is matched once, regardless of how many requests use it.
    """
    blocking_keys = ["zip", "house"]
    unmatched_requests, lot_addresses = materialize_all(
        _normalize_addresses(facts.where(isnull("lot_key")), "unique_key", "text"),
        _normalize_addresses(lots, "lot_key", "known_text")
        .groupBy(*blocking_keys, "known_text")
        .agg(F.min("lot_key").alias("lot_key"), count("*").alias("lots")),
    )
    address_keys = [*blocking_keys, "text"]
    matches_by_distance = (
        fuzzy_match(
            unmatched_requests.select(*address_keys).distinct(),
            lot_addresses,
            blocking_keys,
            max_edits,
        )
        .groupBy(*address_keys, "edit_distance")
        .agg(F.min("lot_key").alias("lot_key"), F.sum("lots").alias("tied_lots"))
    )
    best_matches = first_per_key(matches_by_distance, address_keys, ["edit_distance"])
    linked = skew_join(unmatched_requests, best_matches, address_keys, "inner")
    return linked.select("unique_key", "lot_key", "edit_distance", "tied_lots")
