"""Complaint heat map on a 0.001-degree grid: cell counts, hot spot scores and zone clustering."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    explode,
    expr,
    floor,
    isnotnull,
    lit,
    min_by,
    sqrt,
    stddev_pop,
    struct,
    try_divide,
    when,
)

from hearthlake.geo.cells import cell_id
from hearthlake.operators.components import with_component
from hearthlake.operators.joins import with_group_aggregates
from hearthlake.storage.scratch import materialize

CELLS_PER_DEGREE = 1000


def count_requests_by_cell(requests_df: DataFrame) -> DataFrame:
    """Count requests per non-empty cell. The result is materialized because each report reads it several times."""
    cell_x, cell_y = (
        floor(CELLS_PER_DEGREE * col(name)).cast("int")
        for name in ("longitude", "latitude")
    )
    grouped = requests_df.where(isnotnull("latitude")).groupBy(
        cell_x.alias("cell_x"), cell_y.alias("cell_y")
    )
    return materialize(grouped.agg(count("*").alias("requests")))


def score_hot_spots(cells_df: DataFrame) -> DataFrame:
    """Add each cell's 3x3 neighborhood totals and Getis-Ord `z_score`. Scores above 2 are statistically significant."""
    offsets = explode(lit([-1, 0, 1]))
    dx, dy = col("dx"), col("dy")
    # Explode each cell's count across its 3x3 neighborhood so one aggregation replaces a self-join.
    neighborhood_df = (
        cells_df.withColumn("dx", offsets)
        .withColumn("dy", offsets)
        .groupBy(
            (col("cell_x") + dx).alias("cell_x"), (col("cell_y") + dy).alias("cell_y")
        )
        .agg(
            F.max(when((dx == 0) & (dy == 0), col("requests"))).alias("requests"),
            count("*").cast("int").alias("near_cells"),
            F.sum("requests").alias("near_requests"),
        )
        .where(isnotnull("requests"))
    )
    global_stats = struct(
        count("*").alias("cells"),
        avg("requests").alias("mean"),
        stddev_pop("requests").alias("spread"),
    )
    n, w = col("overall.cells"), col("near_cells")
    standard_error = col("overall.spread") * sqrt(try_divide(n * w - w * w, n - 1))
    z_score = try_divide(col("near_requests") - w * col("overall.mean"), standard_error)
    return (
        neighborhood_df.withColumn("overall", cells_df.agg(global_stats).scalar())
        .withColumn("z_score", z_score)
        .drop("overall")
    )


def cluster_dense_cells(cells_df: DataFrame, threshold_percent: int = 150) -> DataFrame:
    """Cluster adjacent cells with at least `threshold_percent` percent of the mean request count into zones.

    Each zone is a connected component, identified by its westernmost, then southernmost, cell.
    """
    x, y = col("cell_x"), col("cell_y")
    # Use integer ceiling division so counts exactly at the threshold aren't affected by floating-point error.
    min_requests = expr(
        f"({threshold_percent:d} * sum(requests) - 1) div (100 * count(*)) + 1"
    )
    dense_df = materialize(
        cells_df.where(
            col("requests") >= cells_df.agg(min_requests).scalar()
        ).withColumn("cell", cell_id(x, y))
    )
    forward_neighbors = array(
        *(cell_id(x + dx, y + dy) for dx, dy in ((0, 1), (1, -1), (1, 0), (1, 1)))
    )
    neighbors_df = dense_df.select(
        col("cell").alias("from_cell"), explode(forward_neighbors).alias("cell")
    )
    edges_df = neighbors_df.join(dense_df, "cell", "left_semi")
    return with_group_aggregates(
        with_component(dense_df, "cell", edges_df, "zone"),
        ["zone"],
        min_by(x, "cell").alias("zone_x"),
        min_by(y, "cell").alias("zone_y"),
        count("*").alias("zone_cells"),
        F.sum("requests").alias("zone_requests"),
    ).drop("cell", "zone")
