"""Running totals, previous/next values and ranks within groups of any size.

A window function sorts each group in a single task, which is fine for non-skewed groups. Rows with hot
keys are instead range-partitioned on the group and sort keys, which splits them into evenly sized partitions.
Windows then run within each partition, and the other partitions contribute through one summary row each.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    desc,
    lit,
    max_by,
    monotonically_increasing_id,
    row_number,
    spark_partition_id,
    struct,
    when,
    zeroifnull,
)

from hearthlake.functions import ColumnOrName, as_column
from hearthlake.operators import joins
from hearthlake.storage.scratch import materialize

_GROUP = "_group"
_SLICE = "_slice"
_POSITION = "_position"


@dataclass(frozen=True)
class RunningAggregate:
    """An aggregate over each row's preceding or following rows, with a function to merge two partial results."""

    value: Column
    aggregate: Callable[[ColumnOrName], Column]
    combine: Callable[[Column, Column], Column]
    looks_ahead: bool = False

    def over(
        self, value: ColumnOrName, partition_by: Sequence[str], order_by: str
    ) -> Column:
        """Aggregate `value` over the window's preceding rows, or its following rows if `looks_ahead` is set."""
        window = Window.partitionBy(*partition_by).orderBy(
            desc(order_by) if self.looks_ahead else order_by
        )
        return self.aggregate(value).over(
            window.rowsBetween(Window.unboundedPreceding, -1)
        )


def _value_with_position(value: ColumnOrName) -> Column:
    value = as_column(value)
    return when(value.isNotNull(), struct(_POSITION, value.alias("value")))


def total_before(value: ColumnOrName) -> RunningAggregate:
    """Sum `value` over the group's preceding rows; the first row gets 0."""
    return RunningAggregate(
        as_column(value),
        F.sum,
        lambda local, carry: zeroifnull(local) + zeroifnull(carry),
    )


def last_before(value: ColumnOrName) -> RunningAggregate:
    """Take the last non-null value among the group's preceding rows."""
    return RunningAggregate(
        _value_with_position(value),
        F.max,
        lambda local, carry: coalesce(local, carry)["value"],
    )


def first_after(value: ColumnOrName) -> RunningAggregate:
    """Take the first non-null value among the group's following rows."""
    return replace(last_before(value), aggregate=F.min, looks_ahead=True)


@dataclass(frozen=True)
class OrderedGroups:
    """Rows in a deterministic order within their groups. Create instances with `OrderedGroups.of`."""

    placed: DataFrame
    border_groups: DataFrame | None = None
    # The non-skewed groups, set when `placed` contains only hot keys.
    rest: OrderedGroups | None = None

    @classmethod
    def of(
        cls, df: DataFrame, keys: Sequence[str], order_by: Sequence[ColumnOrName]
    ) -> OrderedGroups:
        """Order rows within `keys`, or globally if `keys` is empty. `order_by` must be unique within a group."""
        if not keys:
            return cls._sliced(df, keys, order_by)
        df = materialize(df)
        hot_keys = joins.hot_keys(df, keys)
        if not hot_keys:
            return cls._whole(df, keys, order_by)
        # The list reached its limit, so there may be more hot keys than it contains.
        if len(hot_keys) == joins.MAX_HOT_KEYS:
            return cls._sliced(df, keys, order_by)
        is_hot = joins.is_hot_key(hot_keys, keys)
        return replace(
            cls._sliced(df.where(is_hot), keys, order_by),
            rest=cls._whole(df.where(~is_hot), keys, order_by),
        )

    @classmethod
    def _whole(
        cls, df: DataFrame, keys: Sequence[str], order_by: Sequence[ColumnOrName]
    ) -> OrderedGroups:
        """Keep each group in a single partition. All later windows reuse this window's shuffle."""
        position = row_number().over(
            Window.partitionBy(_GROUP, _SLICE).orderBy(*order_by)
        )
        return cls(
            df.withColumns({_GROUP: struct(*keys), _SLICE: lit(0)}).withColumn(
                _POSITION, position
            )
        )

    @classmethod
    def _sliced(
        cls, df: DataFrame, keys: Sequence[str], order_by: Sequence[ColumnOrName]
    ) -> OrderedGroups:
        sorted_df = df.repartitionByRange(*keys, *order_by).sortWithinPartitions(
            *keys, *order_by
        )
        position_cols = {
            _GROUP: struct(*keys) if keys else lit(0),
            _SLICE: spark_partition_id(),
            _POSITION: monotonically_increasing_id(),
        }
        # Materialize because recomputation could produce different range boundaries.
        positioned = materialize(sorted_df.withColumns(position_cols))
        if len(positioned.inputFiles()) == 1:
            return cls(positioned)
        # Only the last group in a partition can continue into the next one.
        return cls(
            positioned,
            positioned.groupBy(_SLICE)
            .agg(max_by(_GROUP, _POSITION).alias(_GROUP))
            .drop(_SLICE),
        )

    def with_running(self, **columns: RunningAggregate) -> OrderedGroups:
        """Add one column for each given `total_before`, `last_before` or `first_after` aggregate."""
        df, carry = self.placed, dict.fromkeys(columns, lit(None))
        if self.border_groups is not None:
            # Safe to broadcast: at most two rows per partition, for its first and last group.
            df = df.join(
                broadcast(self._from_other_slices(columns)), [_GROUP, _SLICE], "left"
            )
            carry = {name: col("_far")[name] for name in columns}
        local = {
            name: agg.over(agg.value, [_GROUP, _SLICE], _POSITION)
            for name, agg in columns.items()
        }
        results = {
            name: agg.combine(local[name], carry[name]) for name, agg in columns.items()
        }
        non_skewed = self.rest and self.rest.with_running(**columns)
        return replace(
            self, placed=df.withColumns(results).drop("_far"), rest=non_skewed
        )

    def _from_other_slices(self, columns: Mapping[str, RunningAggregate]) -> DataFrame:
        # Safe to broadcast: one row per partition.
        boundary_rows = self.placed.join(
            broadcast(self.border_groups), _GROUP, "left_semi"
        )
        partial_aggs = boundary_rows.groupBy(_GROUP, _SLICE).agg(
            *(agg.aggregate(agg.value).alias(name) for name, agg in columns.items())
        )
        carry = (
            agg.over(name, [_GROUP], _SLICE).alias(name)
            for name, agg in columns.items()
        )
        return partial_aggs.select(_GROUP, _SLICE, struct(*carry).alias("_far"))

    def where(self, condition: Column) -> OrderedGroups:
        """Filter the rows. Running aggregates added afterwards see only the remaining rows."""
        return replace(
            self,
            placed=self.placed.where(condition),
            rest=self.rest and self.rest.where(condition),
        )

    def rows(self) -> DataFrame:
        """Return the rows with the columns added so far."""
        df = self.placed.drop(_GROUP, _SLICE, _POSITION)
        return df.unionByName(self.rest.rows()) if self.rest else df


def with_row_number(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[ColumnOrName],
    output_col: str,
) -> DataFrame:
    """Add a 1-based row number within each group."""
    numbered = (
        OrderedGroups.of(df, keys, order_by)
        .with_running(_earlier=total_before(lit(1)))
        .rows()
    )
    return numbered.select(*df.columns, (col("_earlier") + 1).alias(output_col))


def with_rank(df: DataFrame, measure: str, output_col: str) -> DataFrame:
    """Rank rows by descending `measure`, which must be non-null. Ties share a rank and leave gaps, as in SQL RANK."""
    df = materialize(df)
    counts = df.groupBy(measure).agg(count("*").alias("_rows"))
    cumulative = (
        OrderedGroups.of(counts, [], [desc(measure)])
        .with_running(_higher=total_before("_rows"))
        .rows()
    )
    ranks = cumulative.select(measure, (col("_higher") + 1).alias(output_col))
    return joins.skew_join(df, ranks, [measure]).select(*df.columns, output_col)
