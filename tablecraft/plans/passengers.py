"""Passenger survival jobs: rates by age group, class and class with sex, the prepared
passenger list and scatter points. The rate jobs read the rows as stored, not prepared.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablecraft.functions.bands import age_band, class_label
from tablecraft.functions.numeric import nan_to_null
from tablecraft.functions.text import concat_label
from tablecraft.operators.survival import survival_probabilities
from tablecraft.sources.tables import read_table


def passengers(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "passengers")


def _rate():
    return (F.avg("survived") * 100).cast("double").alias("survival_rate")


def survival_by_age_group(spark: SparkSession, data_dir: str) -> DataFrame:
    """Survival percentage and passenger count per age group present."""
    df = passengers(spark, data_dir).withColumn("age_group", age_band(nan_to_null(F.col("age"))))
    return df.filter(F.col("age_group").isNotNull()).groupBy("age_group").agg(
        F.count(F.lit(1)).alias("passengers"), _rate())


SURVIVAL_BY_AGE_GROUP_SQL = """
SELECT age_group, count(*) AS passengers, 100 * avg(survived) AS survival_rate FROM (
  SELECT survived, CASE WHEN age > 0 AND age <= 17 THEN 'Child' WHEN age > 17 AND age <= 34 THEN 'Young Adult'
    WHEN age > 34 AND age <= 59 THEN 'Adult' WHEN age > 59 THEN 'Senior' END AS age_group
  FROM passengers WHERE NOT isnan(age)) WHERE age_group IS NOT NULL GROUP BY 1
"""


def survival_by_class(spark: SparkSession, data_dir: str) -> DataFrame:
    """Survival percentage per class, labelled 1st, 2nd, 3rd."""
    return passengers(spark, data_dir).groupBy("pclass").agg(_rate()) \
        .select("pclass", class_label(F.col("pclass")).alias("class_label"), "survival_rate")


SURVIVAL_BY_CLASS_SQL = """
SELECT pclass, CASE pclass WHEN 1 THEN '1st' WHEN 2 THEN '2nd' WHEN 3 THEN '3rd' ELSE CAST(pclass AS VARCHAR) END
  AS class_label, 100 * avg(survived) AS survival_rate FROM passengers GROUP BY pclass
"""


def survival_by_class_gender(spark: SparkSession, data_dir: str) -> DataFrame:
    """Survival percentage per class and sex with a combined label such as '1 female'."""
    out = passengers(spark, data_dir).groupBy("pclass", "sex").agg(_rate())
    return out.select(F.col("pclass").alias("class"), F.col("sex").alias("gender"), "survival_rate",
                      concat_label(F.col("pclass"), F.col("sex")).alias("class_gender"))


SURVIVAL_BY_CLASS_GENDER_SQL = """
SELECT pclass AS class, sex AS gender, 100 * avg(survived) AS survival_rate, CAST(pclass AS VARCHAR) || ' ' || sex
  AS class_gender FROM passengers GROUP BY pclass, sex
"""


def prepare_passengers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop passengers without age (NaN counts as missing) or cabin; missing port 'Unknown'."""
    df = passengers(spark, data_dir)
    kept = df.filter(nan_to_null(F.col("age")).isNotNull() & F.col("cabin").isNotNull())
    return kept.withColumn("embarked", F.coalesce(F.col("embarked"), F.lit("Unknown")))


PREPARE_PASSENGERS_SQL = """
SELECT passenger_id, survived, pclass, sex, age, fare, cabin, coalesce(embarked, 'Unknown') AS embarked
FROM passengers WHERE age IS NOT NULL AND NOT isnan(age) AND cabin IS NOT NULL
"""


def fare_survival_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """(series, x, y) points: fare against survival, one series per class."""
    df = passengers(spark, data_dir).filter(F.col("fare").isNotNull())
    return df.select("passenger_id", F.col("pclass").cast("string").alias("series"),
                     F.col("fare").alias("x"), F.col("survived").alias("y"))


FARE_SURVIVAL_POINTS_SQL = """
SELECT passenger_id, CAST(pclass AS VARCHAR) AS series, fare AS x, survived AS y FROM passengers WHERE fare IS NOT NULL
"""


def survival_prediction(spark: SparkSession, data_dir: str) -> DataFrame:
    """A survival probability for every fifth passenger, learned from all others."""
    held_out = F.col("passenger_id") % 5 == 0
    known, asked = passengers(spark, data_dir).where(~held_out), passengers(spark, data_dir).where(held_out)
    return survival_probabilities(known, asked).select("passenger_id", "survived", "probability")
