"""Missing measurements of patients, filled in with what is usual among the training rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyworks.operators.classifier import PATIENT_FEATURES, TRAIN_PERCENT, split_bucket

# Measurements where the device writes 0 for "not measured".
ZERO_IS_MISSING = {"glucose", "arterial_pressure", "thickness_of_tc", "insulin", "body_mass_index"}


def measured(feature: str) -> Column:
    """The value of a feature as a double, or NULL if it is missing."""
    value = F.col(feature).cast("double")
    missing = F.isnan(value) | ((value == 0) if feature in ZERO_IS_MISSING else F.lit(False))
    return F.when(~missing, value)


def feature_medians(patients: DataFrame, features: list[str] = PATIENT_FEATURES) -> DataFrame:
    """``(feature, median, missing)``: the median over training rows, and missing values in all rows."""
    in_train = split_bucket(F.col("patient_id")) < TRAIN_PERCENT
    columns = patients.select(
        F.explode(F.array(*[F.struct(F.lit(f).alias("feature"), measured(f).alias("value"), in_train.alias("train")) for f in features])).alias("c")
    ).select("c.*")
    return columns.groupBy("feature").agg(
        F.median(F.when(F.col("train"), F.col("value"))).alias("median"), F.count_if(F.col("value").isNull()).alias("missing")
    )


def filled_patients(patients: DataFrame, medians: dict[str, float | None]) -> DataFrame:
    """Every patient with all features as doubles, missing ones replaced; ``filled`` counts them."""
    values = {feature: F.coalesce(measured(feature), F.lit(median).cast("double")) for feature, median in medians.items()}
    replaced = [F.when(measured(f).isNull(), 1).otherwise(0) for f, median in medians.items() if median is not None]
    filled = sum(replaced, F.lit(0)).cast("int")
    return patients.select("patient_id", *[value.alias(f) for f, value in values.items()], filled.alias("filled"), "diabet")


# Equivalent SQL (DuckDB dialect), used by the tests, over views ``patients`` and ``split``
# (``patient_id, is_train``).
_PRESENT = {f: f"CASE WHEN isnan({f}::DOUBLE){f' OR {f} = 0' if f in ZERO_IS_MISSING else ''} THEN NULL ELSE {f}::DOUBLE END" for f in PATIENT_FEATURES}
FILLED_PATIENTS_SQL = f"""
WITH present AS (SELECT patient_id, diabet, {", ".join(f"{value} AS {f}" for f, value in _PRESENT.items())} FROM patients),
     usual AS (SELECT {", ".join(f"median({f}) AS m_{f}" for f in PATIENT_FEATURES)} FROM present JOIN split USING (patient_id) WHERE is_train)
SELECT patient_id, {", ".join(f"coalesce({f}, m_{f}) AS {f}" for f in PATIENT_FEATURES)},
       {" + ".join(f"CAST({f} IS NULL AND m_{f} IS NOT NULL AS INTEGER)" for f in PATIENT_FEATURES)} AS filled, diabet
FROM present, usual
"""
