"""The logistic model is checked through its optimality conditions, not a fixed output."""

import numpy as np
from pyspark.sql import functions as F

from tallyworks import catalog
from tallyworks.operators import classifier as C
from tallyworks.sources.schemas import PATIENT_FEATURES

L1 = 0.3 * 0.5
L2 = 0.3 * 0.5  # d/dw of 0.3 * 0.25 * w^2


def test_fit_satisfies_optimality_conditions(spark, sf001):
    patients = catalog.patients(spark, sf001)
    trained = C.train_classifier(patients)
    train = trained.train.select("label", *[F.col("features")]).toPandas()
    x = np.array([v.toArray() for v in train["features"]])
    y = train["label"].to_numpy()
    std = x.std(axis=0, ddof=1)
    coef = trained.model.coefficients.toArray()
    b = coef * std
    z = (x / std) @ b + trained.model.intercept
    p = 1 / (1 + np.exp(-z))
    g = ((p - y)[:, None] * (x / std)).mean(axis=0)
    assert abs((p - y).mean()) < 1e-6
    for gi, bi in zip(g, b):
        if bi != 0:
            assert abs(gi + L1 * np.sign(bi) + L2 * bi) < 1e-6
        else:
            assert abs(gi) <= L1 + 1e-9
    assert np.count_nonzero(b) > 0


def test_predictions_and_counts(spark, sf001):
    patients = catalog.patients(spark, sf001)
    trained = C.train_classifier(patients)
    preds = C.holdout_predictions(trained)
    rows = preds.collect()
    assert all((r["probability"] > 0.5) == (r["prediction"] == 1.0) for r in rows)
    assert {r["prediction"] for r in rows} == {0.0, 1.0}
    acc = C.accuracy_counts(preds).first()
    assert acc["total"] == len(rows)
    assert acc["correct"] == sum(r["label"] == r["prediction"] for r in rows)
    test_ids = {r["patient_id"] for r in rows}
    split = {r["patient_id"]: r["is_train"] for r in C.keyed_split(C.labelled_rows(patients)).collect()}
    assert test_ids == {k for k, v in split.items() if not v}


def test_precision_recall_against_brute_force(spark):
    # Rule-made predictions, so the expected figures can be counted by hand.
    data = [(1, 0.0, 0.0), (2, 0.0, 1.0), (3, 1.0, 1.0), (4, 1.0, 1.0), (5, 1.0, 0.0), (6, 2.0, 0.0)]
    preds = spark.createDataFrame(data, "patient_id long, label double, prediction double")
    got = {r["label"]: tuple(r)[1:] for r in C.precision_recall(preds).collect()}
    assert got[0.0] == (1, 1 / 3, 1 / 2)
    assert got[1.0] == (2, 2 / 3, 2 / 3)
    assert got[2.0] == (0, None, 0.0)


def test_index_labels_ties_sort_as_text(spark):
    # Made-up patients whose class counts tie between 9 and 10.
    rows = [(i, *([1] * len(PATIENT_FEATURES)), d) for i, d in enumerate([9, 9, 10, 10, 3])]
    df = spark.createDataFrame(rows, ["patient_id", *PATIENT_FEATURES, "diabet"])
    got = {r["diabet"]: r["label"] for r in C.index_labels(df).collect()}
    assert got == {10: 0.0, 9: 1.0, 3: 2.0}


def test_random_split_is_disjoint_and_exhaustive(spark, sf001):
    split = catalog.random_split(spark, sf001).collect()
    ids = [r["patient_id"] for r in split]
    assert len(ids) == len(set(ids)) == catalog.patients(spark, sf001).count()
    share = sum(r["is_train"] for r in split) / len(split)
    assert 0.5 < share < 0.7


def test_skipped_rows_reported(spark, sf001):
    patients = catalog.patients(spark, sf001)
    skipped = C.skipped_feature_rows(patients).count()
    assert skipped + C.assemble_features(patients).count() == patients.count()


def test_penalties_are_compared_on_unseen_rows(spark, sf001, scratch):
    from tallyworks.plans import jobs

    patients = catalog.patients(spark, sf001)
    compared = {(r["reg"], r["mix"]): r for r in jobs.classifier_tuning_job(patients, scratch).collect()}
    assert len(compared) == 9
    usable = patients.dropna().count()
    assert {r["scored"] for r in compared.values()} == {usable}
    best = spark.read.parquet(f"{scratch}/best").first()
    assert best["log_loss"] == min(r["log_loss"] for r in compared.values())
    assert spark.read.parquet(f"{scratch}/coefficients").count() == 9
    # Stronger penalties of one kind can't do better here, and all beat a coin.
    assert compared[0.01, 1.0]["log_loss"] < compared[0.3, 1.0]["log_loss"] < 0.6932 + 0.001
