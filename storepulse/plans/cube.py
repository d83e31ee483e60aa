"""Sales by day, buyer gender, age band and level, with all subtotals."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from storepulse.functions.people import age_band
from storepulse.functions.timefmt import strict_date
from storepulse.plans.changes import read_changes
from storepulse.plans.sales import sale_rows

DIMENSIONS = ["day", "gender", "age_band", "level"]
UNKNOWN, ALL = "unknown", "all"


def line_value(price: Column, count: Column) -> Column:
    """Price times count; 0 unless there is a price and the count is digits only."""
    return F.coalesce(price * F.when(count.rlike(r"^[0-9]+\z"), count.try_cast("double")), F.lit(0.0))


def cube_sales(sales: DataFrame) -> DataFrame:
    """Lines, buyers and value for every combination of the dimensions' values and ``all``.

    Each buyer's lines are summed first, so that what is repeated for the sixteen
    groupings is no larger than the number of buyers a day.
    """
    values = {
        "day": F.when(strict_date(F.col("dt")).isNotNull(), F.col("dt")),
        "gender": F.upper("user_gender"), "age_band": age_band(F.col("user_age")), "level": F.col("user_level"),
    }
    lines = sales.select(*[F.coalesce(values[d], F.lit(UNKNOWN)).alias(d) for d in DIMENSIONS], "user_id", line_value(F.col("sku_price"), F.col("sku_num")).alias("amount"))
    buyers = lines.groupBy(*DIMENSIONS, "user_id").agg(F.count("*").alias("n"), F.sum("amount").alias("amount"))
    totals = buyers.cube(*DIMENSIONS).agg(
        *[F.grouping(d).alias(f"all_{d}") for d in DIMENSIONS],
        F.sum("n").alias("n_lines"), F.count_distinct("user_id").alias("n_buyers"), F.sum("amount").alias("amount"),
    )
    names = [F.when(F.col(f"all_{d}") == 1, ALL).otherwise(F.col(d)).alias(d) for d in DIMENSIONS]
    return totals.where("n_lines > 0").select(*names, "n_lines", "n_buyers", "amount")


def sale_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sale lines, buyers and value by day, gender, age band and level, with all subtotals."""
    return cube_sales(sale_rows(read_changes(spark, data_dir), columns=["dt", "user_gender", "user_age", "user_level", "user_id", "sku_price", "sku_num"]))
