"""When products were out of stock, from the verdicts of guarded posting."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockflow.operators.ledger import DEFAULT_BUCKET_WIDTH, KEY, last_known


def out_of_stock_periods(verdicts: DataFrame, levels: DataFrame, movements: DataFrame,
                         bucket_width: int = DEFAULT_BUCKET_WIDTH) -> DataFrame:
    """Unbroken periods in which a key's balance is 0 or less, with the sales refused meanwhile.

    Only movements that see or leave such a balance matter. Each belongs to the period that the
    latest movement to empty the key began; null stands for one that the opening balance began.
    Periods are found across ranges of ids and summed with map-side combine, so a key with much
    of the ledger takes many tasks. ``movements`` gives the dates.
    """
    empty_before, empty_after = F.col("balance_before") <= 0, F.col("balance_after") <= 0
    touched = verdicts.filter(empty_before | empty_after).select(
        *KEY, "movement_id", F.when(~empty_before & empty_after, F.col("movement_id")).alias("period"),
        F.when(empty_before & ~empty_after, F.col("movement_id")).alias("end"),
        F.when(~F.col("accepted") & (F.col("movement_type") == "sale"), F.col("quantity").cast("bigint")).alias("refused"))
    periods = last_known(touched, KEY, "movement_id", "period", bucket_width).groupBy(*KEY, "period").agg(
        F.min("end").alias("end"), F.count("refused").alias("refused_sales"),
        F.coalesce(F.sum("refused"), F.lit(0)).alias("refused_units"))
    zero = F.lit(0).cast("bigint")
    from_start = levels.dropDuplicates(KEY).filter("quantity <= 0").select(*KEY)
    opened = from_start.join(periods.filter("period IS NULL"), KEY, "left").select(
        *KEY, "period", "end", F.coalesce("refused_sales", zero).alias("refused_sales"),
        F.coalesce("refused_units", zero).alias("refused_units"))
    periods = periods.filter("period IS NOT NULL").unionByName(opened)
    dates = movements.select("movement_id", "movement_date").dropDuplicates(["movement_id"])
    for side, name in (("period", "start"), ("end", "end")):
        named = dates.select(F.col("movement_id").alias(side), F.col("movement_date").alias(f"{name}_date"))
        periods = periods.join(named, side, "left")
    return periods.select(*KEY, F.col("period").alias("start_movement_id"), "start_date",
                          F.col("end").alias("end_movement_id"), "end_date", "refused_sales", "refused_units")
