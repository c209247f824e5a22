"""Elastic-net logistic classification of diabetes from eight screening measurements.

Steps: pack features (rows with a NULL measurement are set aside, zeros are kept as
values), index the class by frequency, split train/test by a keyed hash, fit
``pyspark.ml``'s logistic regression (OWL-QN on standardised features, one distributed
gradient aggregation per iteration) and score the held-out rows.

The keyed split hashes ``'11:' + patient_id`` with MD5 and keeps the first eight hex
digits, so membership depends only on the id -- never on partitioning or row order.
"""

from __future__ import annotations

from dataclasses import dataclass
from multiprocessing.pool import ThreadPool

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyworks.sources.schemas import PATIENT_FEATURES

SPLIT_SALT = "11:"
TRAIN_PERCENT = 60


def complete_rows(patients: DataFrame, features: list[str] = PATIENT_FEATURES) -> F.Column:
    """True for rows with no NULL among ``features``."""
    cond = F.lit(True)
    for f in features:
        cond = cond & F.col(f).isNotNull()
    return cond


def assemble_features(patients: DataFrame, features: list[str] = PATIENT_FEATURES) -> DataFrame:
    """``(patient_id, features)``: the measurements as a double array, in ``features`` order."""
    return patients.where(complete_rows(patients, features)).select(
        "patient_id", F.array(*[F.col(f).cast("double") for f in features]).alias("features")
    )


def skipped_feature_rows(patients: DataFrame, features: list[str] = PATIENT_FEATURES) -> DataFrame:
    """``(patient_id, missing)``: rows left out of training, with the NULL feature names."""
    missing = F.array_compact(
        F.array(*[F.when(F.col(f).isNull(), F.lit(f)) for f in features])
    )
    return patients.where(~complete_rows(patients, features)).select("patient_id", missing.alias("missing"))


def labelled_rows(patients: DataFrame, label_col: str = "diabet") -> DataFrame:
    """Rows usable for training or testing: every feature and the class present."""
    return patients.where(complete_rows(patients) & F.col(label_col).isNotNull())


def index_labels(patients: DataFrame, label_col: str = "diabet") -> DataFrame:
    """``(diabet, rows, label)``: most frequent class 0.0; ties by class text ascending.

    Only the per-class counts (one row per class) meet the ordering window.
    """
    counts = labelled_rows(patients, label_col).groupBy(label_col).agg(F.count("*").alias("rows"))
    order = Window.orderBy(F.desc("rows"), F.col(label_col).cast("string"))
    return counts.withColumn("label", (F.row_number().over(order) - 1).cast("double"))


def split_bucket(key: F.Column, salt: str = SPLIT_SALT) -> F.Column:
    """0..99 from the first eight hex digits of ``md5(salt + key)`` read as an integer."""
    digest = F.md5(F.concat(F.lit(salt), key.cast("string")))
    return (F.conv(F.substring(digest, 1, 8), 16, 10).cast("bigint") % 100).cast("int")


def keyed_split(patients: DataFrame, key: str = "patient_id", salt: str = SPLIT_SALT,
                train_percent: int = TRAIN_PERCENT) -> DataFrame:
    """``(patient_id, bucket, is_train)`` from an MD5 hash of the salted key."""
    bucket = split_bucket(F.col(key), salt)
    return patients.select(F.col(key).alias("patient_id"), bucket.alias("bucket")).withColumn(
        "is_train", F.col("bucket") < train_percent
    )


def random_split(patients: DataFrame, weights: tuple[float, float] = (0.6, 0.4), seed: int = 11) -> DataFrame:
    """``(patient_id, is_train)`` from ``randomSplit`` with a fixed seed.

    The assignment depends on partitioning, so it is reproducible only for the same
    input layout; :func:`keyed_split` is the stable alternative.
    """
    train, test = patients.select("patient_id").randomSplit(list(weights), seed)
    return train.withColumn("is_train", F.lit(True)).unionByName(test.withColumn("is_train", F.lit(False)))


@dataclass
class TrainedClassifier:
    """A fitted model with the frames it was trained and evaluated on."""

    model: LogisticRegressionModel
    train: DataFrame
    test: DataFrame
    labels: DataFrame


def prepared(patients: DataFrame, label_col: str = "diabet") -> tuple[DataFrame, DataFrame]:
    """Labelled rows with ``features`` (vector), ``label`` and ``is_train``; and the label map."""
    labels = index_labels(patients, label_col)
    rows = labelled_rows(patients, label_col)
    assembler = VectorAssembler(inputCols=PATIENT_FEATURES, outputCol="features", handleInvalid="error")
    # The split is a column of the row itself, and the label map has one row per class,
    # so the only join broadcasts a table bounded by the number of classes.
    rows = rows.withColumn("is_train", split_bucket(F.col("patient_id")) < TRAIN_PERCENT)
    data = assembler.transform(rows).join(F.broadcast(labels.select(label_col, "label")), label_col)
    return data.select("patient_id", "features", "label", "is_train"), labels


def train_classifier(
    patients: DataFrame,
    max_iter: int = 100,
    reg_param: float = 0.3,
    elastic_net: float = 0.5,
    tol: float = 1e-10,
) -> TrainedClassifier:
    """Fit the elastic-net logistic model on the keyed training split.

    The objective is mean log-loss + ``reg_param`` * (``elastic_net`` * L1 +
    (1 - ``elastic_net``) / 2 * L2^2) on standardised features, intercept unpenalised.
    The training rows are persisted for the iterations and released after the fit.
    """
    data, labels = prepared(patients)
    train = data.where("is_train").persist()
    test = data.where(~F.col("is_train"))
    lr = LogisticRegression(
        featuresCol="features",
        labelCol="label",
        maxIter=max_iter,
        regParam=reg_param,
        elasticNetParam=elastic_net,
        standardization=True,
        fitIntercept=True,
        tol=tol,
        family="binomial",
    )
    model = lr.fit(train)
    train.unpersist()
    return TrainedClassifier(model=model, train=data.where("is_train"), test=test, labels=labels)


def coefficients(trained: TrainedClassifier) -> DataFrame:
    """``(term, value)``: the intercept and one coefficient per feature, original scale."""
    return model_terms(trained.train.sparkSession, trained.model)


def model_terms(spark: SparkSession, model: LogisticRegressionModel) -> DataFrame:
    """``(term, value)`` of a fitted model."""
    rows = [("intercept", float(model.intercept))] + [
        (name, float(v)) for name, v in zip(PATIENT_FEATURES, model.coefficients.toArray())
    ]
    return spark.createDataFrame(rows, "term string, value double")


def holdout_predictions(trained: TrainedClassifier) -> DataFrame:
    """``(patient_id, label, probability, prediction)`` for every test row."""
    scored = trained.model.transform(trained.test)
    return scored.select(
        "patient_id",
        "label",
        vector_to_array("probability").getItem(1).alias("probability"),
        "prediction",
    )


def accuracy_counts(predictions: DataFrame) -> DataFrame:
    """``(correct, total)`` in one aggregation pass."""
    return predictions.agg(
        F.count_if(F.col("label") == F.col("prediction")).alias("correct"),
        F.count("*").alias("total"),
    )


def precision_recall(predictions: DataFrame) -> DataFrame:
    """``(label, true_positives, precision, recall)`` per label present.

    One pass builds the small confusion table (label x prediction); each cell then
    counts once for its true class and once for its predicted class, and a single
    aggregation per class yields true positives, actual and predicted totals.
    """
    confusion = predictions.groupBy("label", "prediction").agg(F.count("*").alias("n"))
    hit = F.when(F.col("label") == F.col("prediction"), F.col("n")).otherwise(F.lit(0))
    sides = confusion.select(
        F.explode(
            F.array(
                F.struct(F.col("label").alias("cls"), F.col("n").alias("actual"),
                         F.lit(0).cast("bigint").alias("predicted"), hit.alias("tp")),
                F.struct(F.col("prediction").alias("cls"), F.lit(0).cast("bigint").alias("actual"),
                         F.col("n").alias("predicted"), F.lit(0).cast("bigint").alias("tp")),
            )
        ).alias("s")
    ).select("s.*")
    per_class = sides.groupBy("cls").agg(
        F.sum("tp").alias("tp"), F.sum("actual").alias("actual"), F.sum("predicted").alias("predicted")
    ).where(F.col("actual") > 0)
    return per_class.select(
        F.col("cls").alias("label"),
        F.col("tp").cast("bigint").alias("true_positives"),
        F.try_divide(F.col("tp").cast("double"), F.nullif(F.col("predicted"), F.lit(0)).cast("double")).alias("precision"),
        F.try_divide(F.col("tp").cast("double"), F.col("actual").cast("double")).alias("recall"),
    )


@dataclass
class Penalty:
    """A penalty setting and its log-loss on rows that its models hadn't seen."""

    reg: float
    mix: float
    scored: int
    log_loss: float


def _elastic_net(reg: float, mix: float, max_iter: int = 100, tol: float = 1e-7) -> LogisticRegression:
    return LogisticRegression(
        maxIter=max_iter, regParam=reg, elasticNetParam=mix, standardization=True, tol=tol, family="binomial"
    )


def compare_penalties(
    patients: DataFrame,
    regs: tuple[float, ...] = (0.01, 0.1, 0.3),
    mixes: tuple[float, ...] = (0.0, 0.5, 1.0),
    folds: int = 5,
    parallel: int = 4,
) -> tuple[list[Penalty], LogisticRegressionModel]:
    """Cross-validated log-loss of each penalty setting, and the best one's model of all rows.

    A row's fold comes from the hash that :func:`keyed_split` uses (``folds`` must divide 100).
    The prepared rows are persisted for all fits; ``parallel`` settings are tried at a time.
    """
    data, _ = prepared(patients)
    data = data.withColumn("fold", split_bucket(F.col("patient_id")) % folds).persist()

    def score(setting: tuple[float, float]) -> Penalty:
        scored = None
        for fold in range(folds):
            seen, held_out = data.where(F.col("fold") != fold), data.where(F.col("fold") == fold)
            part = _elastic_net(*setting).fit(seen).transform(held_out).select("probability", "label")
            scored = part if scored is None else scored.unionByName(part)
        given = F.get(vector_to_array("probability"), F.col("label").cast("int"))
        return Penalty(*setting, *scored.agg(F.count("*"), F.avg(-F.log(given))).first())

    try:
        with ThreadPool(parallel) as pool:
            penalties = pool.map(score, [(reg, mix) for reg in regs for mix in mixes])
        best = min(penalties, key=lambda p: p.log_loss)
        return penalties, _elastic_net(best.reg, best.mix).fit(data)
    finally:
        data.unpersist()


_DUCK_COMPLETE = " AND ".join(f"{f} IS NOT NULL" for f in PATIENT_FEATURES)

# Equivalent SQL (DuckDB dialect), used by the tests, over a view named ``patients``.
ASSEMBLE_FEATURES_SQL = f"""
SELECT patient_id, [{", ".join(f"CAST({f} AS DOUBLE)" for f in PATIENT_FEATURES)}] AS features
FROM patients WHERE {_DUCK_COMPLETE}
"""

INDEX_LABELS_SQL = f"""
SELECT diabet, rows,
       CAST(row_number() OVER (ORDER BY rows DESC, CAST(diabet AS VARCHAR)) - 1 AS DOUBLE) AS label
FROM (SELECT diabet, count(*) AS rows FROM patients WHERE {_DUCK_COMPLETE} AND diabet IS NOT NULL GROUP BY 1)
"""

KEYED_SPLIT_SQL = """
SELECT patient_id, CAST(h % 100 AS INTEGER) AS bucket, h % 100 < 60 AS is_train
FROM (SELECT patient_id, CAST(('0x' || substr(md5('11:' || CAST(patient_id AS VARCHAR)), 1, 8)) AS BIGINT) AS h
      FROM patients)
"""
