"""Request status history (SCD Type 2): one row per status validity period."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    avg,
    col,
    count,
    isnotnull,
    isnull,
    lit,
    max_by,
    struct,
    unix_micros,
    upper,
)

from hearthlake.functions.parsing import feed_time
from hearthlake.operators.ordered import (
    OrderedGroups,
    first_after,
    last_before,
    total_before,
)


def status_history(complaint_feed: DataFrame) -> DataFrame:
    """Build contiguous, non-overlapping status periods, ordered by update time regardless of arrival order.

    Ties on update time are broken by the latest delivery. Null is treated as a distinct status.
    """
    # Wrap in a struct to distinguish a null status from a missing previous version.
    state = struct(upper("status").alias("status"))
    versions = (
        complaint_feed.groupBy(
            "unique_key",
            feed_time("resolution_action_updated_date").alias("valid_from"),
        )
        .agg(max_by(state, struct("fetched_at", "delivery_id")).alias("state"))
        .where(isnotnull("valid_from"))
    )
    periods = (
        OrderedGroups.of(versions, ["unique_key"], ["valid_from"])
        .with_running(previous_state=last_before("state"))
        .where(~col("state").eqNullSafe(col("previous_state")))
        .with_running(
            earlier_periods=total_before(lit(1)), valid_to=first_after("valid_from")
        )
    )
    return periods.rows().select(
        "unique_key",
        (col("earlier_periods") + 1).cast("int").alias("version_no"),
        "state.status",
        "valid_from",
        "valid_to",
        isnull("valid_to").alias("is_current"),
    )


def status_at(history: DataFrame, as_of: Column) -> DataFrame:
    """Return each request's period valid at `as_of`, omitting requests whose history starts later."""
    return history.where(
        (col("valid_from") <= as_of) & (col("is_current") | (col("valid_to") > as_of))
    )


def status_transitions(history: DataFrame) -> DataFrame:
    """Count status transitions, including reopenings, and compute the mean hours spent in the previous status."""
    hours = (unix_micros("valid_to") - unix_micros("valid_from")) / 3.6e9
    periods = history.select(
        "unique_key",
        "version_no",
        col("status").alias("from_status"),
        hours.alias("hours"),
    )
    next_periods = history.selectExpr(
        "unique_key", "version_no - 1 AS version_no", "status AS to_status"
    )
    transitions = periods.join(next_periods, ["unique_key", "version_no"]).groupBy(
        "from_status", "to_status"
    )
    return transitions.agg(
        count("*").alias("changes"), avg("hours").alias("mean_hours")
    )
