"""Shop users: the latest-record lookup table, point-in-time snapshots and ages.

A user's record is the after image of its latest insert or update by log
position ``(seq, row_pos)``.  Deletes are ignored, so deleted users stay
available for enriching their past sales.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from storepulse.functions.people import age_band, age_years
from storepulse.functions.timefmt import epoch_millis
from storepulse.operators.dedup import last_per_key
from storepulse.plans.changes import USER_FIELDS, user_images

USER_COLUMNS = USER_FIELDS + ["seq", "ts"]
DEFAULT_SNAPSHOT = "2025-03-06 12:00:00"
DEFAULT_AGE_AS_OF = "2025-03-10 00:00:00"


def latest_users(images: DataFrame) -> DataFrame:
    """One row per user id: the image with the largest ``(seq, row_pos)``."""
    return last_per_key(images, ["id"], ["seq", "row_pos"]).select(*USER_COLUMNS)


def user_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """The user lookup table: latest full record per id from inserts and updates."""
    return latest_users(user_images(spark, data_dir))


def user_dimension_as_of(spark: SparkSession, data_dir: str, as_of: str = DEFAULT_SNAPSHOT) -> DataFrame:
    """Every user's latest record among changes executed at or before ``as_of`` (UTC)."""
    cutoff = F.timestamp_millis(F.lit(epoch_millis(as_of)))
    return latest_users(user_images(spark, data_dir).where(F.col("ts") <= cutoff))


def user_versions(images: DataFrame) -> DataFrame:
    """Every image that ever was a user's latest one, with the time from and to which it was.

    An image ends when the first later one was executed.  One that a later image
    preceded in time never held and gives no row, so at any instant a user has
    one version at most.
    """
    later = Window.partitionBy("id").orderBy(F.col("seq").desc(), F.col("row_pos").desc()).rowsBetween(Window.unboundedPreceding, -1)
    versions = images.where(F.col("id").isNotNull()).distinct().withColumn("valid_to", F.min("ts").over(later))
    return versions.where(F.col("valid_to").isNull() | (F.col("valid_to") > F.col("ts"))).withColumnRenamed("ts", "valid_from")


def user_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every version of each shop user with the span of time in which it held."""
    return user_versions(user_images(spark, data_dir)).select(*USER_FIELDS, "seq", "valid_from", "valid_to")


def with_age(users: DataFrame, as_of_ms: int, birthday: str = "birthday") -> DataFrame:
    age = age_years(F.col(birthday), as_of_ms)
    return users.withColumn("age", age).withColumn("band", age_band(F.col("age")))


def user_ages(spark: SparkSession, data_dir: str, as_of: str = DEFAULT_AGE_AS_OF) -> DataFrame:
    """Age in whole 365-day years and age band of every known user as of ``as_of``."""
    users = user_dimension(spark, data_dir).select("id", "birthday")
    return with_age(users, epoch_millis(as_of)).select("id", "birthday", "age", "band")


def female(gender: Column) -> Column:
    return F.upper(gender) == "F"
