"""Storage layout and table accessors for a data lake."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_distinct, lit

from hearthlake.storage.versions import VersionedTable


class Lake:
    """The versioned tables of one lake. Readers always see the latest committed version of each table."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.spark, self.folder = spark, folder
        self.bronze_folder = f"{folder}/bronze"
        self.current_folder = f"{folder}/current"
        self.silver_folder = f"{folder}/silver/transformed_data"
        self.gold_folder = f"{folder}/gold/dashboard_data"
        self.silver_table = VersionedTable(spark, self.silver_folder)
        self.gold_table = VersionedTable(spark, self.gold_folder)
        self.master_table = VersionedTable(spark, f"{self.bronze_folder}/master")
        self.fact_table = VersionedTable(spark, f"{folder}/warehouse/complaint_facts")
        self.lot_table = VersionedTable(spark, f"{folder}/warehouse/lot_dimension")
        self.history_table = VersionedTable(spark, f"{folder}/warehouse/status_history")

    def is_finished(self) -> bool:
        """Return whether Silver and Gold were committed by the same run."""
        silver_run = self.silver_table.last_commit().get("run")
        return (
            silver_run is not None
            and silver_run == self.gold_table.last_commit().get("run")
        )

    def silver(self) -> DataFrame:
        """Read the latest committed version of Silver."""
        return self.silver_table.read()

    def gold(self) -> DataFrame:
        """Read the latest committed version of Gold, even during a refresh or after a failed one."""
        return self.gold_table.read()

    def control_totals(self) -> DataFrame:
        """Return counts and sums per layer and borough, for reconciliation across layers and reruns."""
        silver = self.silver().withColumn("layer", lit("silver"))
        layers = silver.unionByName(
            self.gold().withColumn("layer", lit("gold")), allowMissingColumns=True
        )
        return layers.groupBy("layer", "borough").agg(
            count("*").alias("row_count"),
            count_distinct("unique_key").alias("requests"),
            F.sum("validation").alias("validated_rows"),
            F.sum("resolution_time").alias("resolution_days_sum"),
            F.sum("building_age").alias("building_age_sum"),
        )
