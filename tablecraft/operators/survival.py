"""A logistic model of passenger survival, fitted in Spark on any number of rows."""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablecraft.functions.numeric import nan_to_null

# Half as strong a penalty moved the log loss by less than a thousandth.
PENALTY = 0.001
CHILD_BELOW = 16


def _features(typical_age: float, typical_fare: float) -> dict[str, Column]:
    """Numbers for the model, none of them NULL; a missing age or fare is typical and marked."""
    age, fare = nan_to_null(F.col("age")), nan_to_null(F.col("fare"))
    female = F.coalesce(F.col("sex") == "female", F.lit(False))
    is_class = {n: F.coalesce(F.col("pclass") == n, F.lit(False)) for n in (1, 2)}
    child = F.coalesce(age < CHILD_BELOW, F.lit(False))
    flags = {"female": female, "first": is_class[1], "second": is_class[2], "child": child,
             "female_first": female & is_class[1], "female_second": female & is_class[2], "boy": child & ~female,
             "no_age": age.isNull(), "no_fare": fare.isNull(), "has_cabin": F.col("cabin").isNotNull()}
    flags |= {f"from_{port}": F.coalesce(F.col("embarked") == port, F.lit(False)) for port in "CQ"}
    numbers = {"age": F.coalesce(age, F.lit(typical_age)),
               "log_fare": F.log1p(F.greatest(F.lit(0.0), F.coalesce(fare, F.lit(typical_fare))))}
    return {name: flag.cast("double") for name, flag in flags.items()} | numbers


def survival_probabilities(known: DataFrame, asked: DataFrame) -> DataFrame:
    """Add ``probability``, the chance of survival learned from ``known``, to ``asked``.

    Everything the model uses, typical values included, comes from ``known``. If all its rows
    share one outcome, that is every probability; without rows it is one half.
    """
    rate, age, fare = known.agg(F.avg("survived"), F.avg(nan_to_null(F.col("age"))), F.avg(nan_to_null(F.col("fare")))).first()
    if rate is None or rate in (0, 1):
        return asked.withColumn("probability", F.lit(0.5 if rate is None else float(rate)))
    features = _features(age or 0.0, fare or 0.0)
    assembler = VectorAssembler(inputCols=[f"_{name}" for name in features], outputCol="_features")

    def assembled(df: DataFrame) -> DataFrame:
        return assembler.transform(df.select("*", *(f.alias(f"_{name}") for name, f in features.items())))

    learning = assembled(known.where(F.col("survived").isNotNull()).withColumn("_label", F.col("survived").cast("double")))
    model = LogisticRegression(featuresCol="_features", labelCol="_label", probabilityCol="_probability",
                               rawPredictionCol="_raw", predictionCol="_prediction", regParam=PENALTY).fit(learning)
    found = model.transform(assembled(asked))
    return found.select(*asked.columns, vector_to_array("_probability")[1].alias("probability"))
