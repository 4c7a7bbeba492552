"""A ledger of booked revenue: figures once posted stay, and later changes are posted as corrections.

Every run writes its entries to a new folder under the ledger. Only folders with a success marker
count, so a run that was stopped has posted nothing, and nothing is ever rewritten or removed.
"""

from __future__ import annotations

import os
import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staymart.plans import models as M
from staymart.plans.reports import money_sum

ENTRY = "run int, listing_id bigint, month date, booked_nights bigint, revenue decimal(38,9)"


def monthly_bookings(stg_cal: DataFrame) -> DataFrame:
    """Booked nights and their revenue per listing and month, where there are any."""
    booked = stg_cal.where(M.booked() & F.col("date").isNotNull())
    return booked.groupBy("listing_id", M.month_of().alias("month")).agg(
        F.count(F.lit(1)).alias("booked_nights"), money_sum().alias("revenue"))


@dataclass(frozen=True)
class RevenueLedger:
    """The entries stored under one folder."""

    spark: SparkSession
    base: str

    def entries(self) -> DataFrame:
        """All posted entries."""
        marker = self.spark._jvm.org.apache.hadoop.fs.Path(self.base, "*/_SUCCESS")
        files = marker.getFileSystem(self.spark._jsc.hadoopConfiguration()).globStatus(marker)
        folders = [f.getPath().getParent().toString() for f in files or []]
        if not folders:
            return self.spark.createDataFrame([], ENTRY)
        return self.spark.read.schema(ENTRY).parquet(*folders)

    def post(self, stg_cal: DataFrame) -> None:
        """Post what a state of the clean calendar changes against all entries so far.

        The state and the negated entries are added up per listing and month; what is left is
        the correction. A state that is posted again leaves nothing, and uses up no run number.
        """
        posted = self.entries()
        run = (posted.agg(F.max("run")).first()[0] or 0) + 1
        undone = posted.select("listing_id", "month", (-F.col("booked_nights")).alias("booked_nights"),
                               (-F.col("revenue")).alias("revenue"))
        left = monthly_bookings(stg_cal).unionByName(undone).groupBy("listing_id", "month").agg(
            F.sum("booked_nights").alias("booked_nights"), F.sum("revenue").cast("decimal(38,9)").alias("revenue"))
        changes = left.where("booked_nights <> 0 or revenue <> 0")
        changes.select(F.lit(run).alias("run"), "*").write.parquet(os.path.join(self.base, uuid.uuid4().hex))
