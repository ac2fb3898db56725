"""Class-balanced multinomial logistic regression ("v2") on the feature matrix.

The pieces mirror a standard scikit-style recipe on Spark:

* remaining nulls become -1 in ``days_since`` columns and 0 elsewhere;
* features are z-scored with the training rows' mean and *population*
  standard deviation (scale 1 for a constant column), from one aggregate;
* balanced weights n / (classes * n_class) enter as a weight column;
* MLlib fits the multinomial model. Its loss is the weighted mean, so the L2
  strength that matches "C * sum(w * loss) + |W|^2 / 2" is
  regParam = 1 / (C * sum(w)), with MLlib's own standardisation off because
  the input is already scaled;
* MLlib fits along the features' principal axes. Many features say nearly the
  same (a count, its flag, its logarithm), which would take L-BFGS three times
  as many passes over the rows. The axes are a rotation, so loss, penalty and
  optimum stay the same; the coefficients are turned back afterwards.

The fitted state (feature list, lead sources, medians, moments and the MLlib
model) is saved together so that jobs arriving later are scored with exactly
the columns and constants the model was fitted with.
"""

from __future__ import annotations

import json
import os
from dataclasses import dataclass

import numpy as np
from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import PCAModel, StandardScalerModel, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.linalg import DenseMatrix, DenseVector
from pyspark.ml.stat import Correlation, Summarizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from jobsignal import config as C
from jobsignal.operators.features import FeatureState
from jobsignal.operators.metrics import PROB_COLUMNS
from jobsignal.operators.rules import category_name


def sentinel_fill(df: DataFrame, cols) -> DataFrame:
    return df.fillna({c: (-1.0 if "days_since" in c else 0.0) for c in cols})


def class_weights(train: DataFrame, label: str = "noisy_category") -> DataFrame:
    """One row per category present in the training rows: count and weight.

    The result has at most four rows (one per category).
    """
    from jobsignal.operators.rules import category_code
    counts = train.groupBy(label).agg(F.count("*").alias("train_count"))
    tot = counts.agg(F.sum("train_count").alias("_N"), F.count("*").alias("_k"))
    j = counts.withColumn("_one", F.lit(1)).join(F.broadcast(tot.withColumn("_one", F.lit(1))), "_one")
    return j.select(F.col(label).alias("category"), category_code(F.col(label)).alias("code"),
                    "train_count", (F.col("_N") / (F.col("_k") * F.col("train_count"))).alias("weight"))


def assembled(df: DataFrame, cols) -> DataFrame:
    """``df`` with the columns ``cols`` as one vector, ``_values``, nulls filled."""
    return VectorAssembler(inputCols=list(cols), outputCol="_values").transform(sentinel_fill(df, cols))


def fit_scaler(train: DataFrame, cols) -> tuple[dict, dict]:
    """Means and population deviations of the training rows, nulls filled (one aggregate)."""
    return vector_moments(assembled(train, cols), cols)


def vector_moments(rows: DataFrame, cols) -> tuple[dict, dict]:
    """``fit_scaler`` of rows that are assembled. One aggregate over vectors takes a fraction
    of the time of two aggregates per column."""
    found = rows.groupBy(F.lit("all")).agg(Summarizer.metrics("count", "mean", "variance").summary(F.col("_values")).alias("s")).first()
    if found is None:
        return dict.fromkeys(cols, 0.0), dict.fromkeys(cols, 1.0)
    n, mean, variance = found["s"]["count"], found["s"]["mean"], found["s"]["variance"]
    spread = np.sqrt(variance.toArray() * (n - 1) / n)
    return dict(zip(cols, mean.toArray().tolist())), {c: float(s) if s > 0 else 1.0 for c, s in zip(cols, spread)}


def scaled(rows: DataFrame, cols, means: dict, scales: dict) -> DataFrame:
    """Assembled rows with their z-scored vector, ``_features``."""
    scaler = StandardScalerModel._create_from_java_class(
        "org.apache.spark.ml.feature.StandardScalerModel", "scaler",
        DenseVector([scales[c] for c in cols]), DenseVector([means[c] for c in cols]))
    return scaler.transform(rows, {scaler.inputCol: "_values", scaler.outputCol: "_features", scaler.withMean: True, scaler.withStd: True})


def standardize(df: DataFrame, cols, means: dict, scales: dict) -> DataFrame:
    return df.withColumns({c: (F.col(c) - F.lit(means[c])) / F.lit(scales[c]) for c in cols})


def principal_axes(x: DataFrame, col: str, size: int, narrow: float = 1e-4) -> np.ndarray:
    """Orthonormal axes (one per column) along which the vectors of ``col`` hardly correlate.

    MLlib scales every axis to deviation 1, which would blow up those that hold next to no
    variance. They are reflected together with the widest one, so that each gets a share of it.

    NumPy decomposes the small correlation matrix: MLlib's PCA can fail to converge in its own
    decomposition when several fits run side by side.
    """
    related = Correlation.corr(x, col).first()[0].toArray()
    constant = np.isnan(related).sum(axis=1) >= max(size - 1, 1)
    related = np.nan_to_num(related) - np.diag(constant.astype(float))
    variance, axes = np.linalg.eigh(related)
    variance, axes = variance[::-1], axes[:, ::-1].copy()
    group = np.flatnonzero((variance < narrow) | (np.arange(size) == 0))
    if len(group) > 1:
        u = np.eye(len(group))[0] - len(group) ** -0.5
        axes[:, group] = axes[:, group] @ (np.eye(len(group)) - 2 * np.outer(u, u) / (u @ u))
    return axes


def _dense(m: np.ndarray) -> DenseMatrix:
    return DenseMatrix(*m.shape, m.ravel(order="F"))


@dataclass
class TriageModel:
    """Everything needed to score jobs exactly as at fit time."""

    state: FeatureState
    means: dict
    scales: dict
    lr: LogisticRegressionModel
    C: float = 1.0

    @property
    def features(self) -> list[str]:
        return self.state.feature_names

    def save(self, path: str) -> None:
        self.lr.write().overwrite().save(os.path.join(path, "lr"))
        meta = {"state": json.loads(self.state.to_json()), "means": self.means, "scales": self.scales, "C": self.C}
        spark = self.lr.sparkSession if hasattr(self.lr, "sparkSession") else None
        from pyspark.sql import SparkSession
        spark = spark or SparkSession.getActiveSession()
        spark.createDataFrame([(json.dumps(meta, sort_keys=True),)], "meta string") \
             .coalesce(1).write.mode("overwrite").json(os.path.join(path, "meta"))

    @classmethod
    def load(cls, spark, path: str) -> "TriageModel":
        meta = json.loads(spark.read.json(os.path.join(path, "meta")).first()["meta"])
        lr = LogisticRegressionModel.load(os.path.join(path, "lr"))
        return cls(state=FeatureState(**meta["state"]), means=meta["means"], scales=meta["scales"],
                   lr=lr, C=meta["C"])

    def score(self, matrix: DataFrame) -> DataFrame:
        """Category, four probabilities and confidence for every row of ``matrix``."""
        cols = self.features
        x = scaled(assembled(matrix, cols), cols, self.means, self.scales)
        pred = self.lr.setFeaturesCol("_features").setProbabilityCol("_prob") \
                      .setRawPredictionCol("_raw").setPredictionCol("_pred").transform(x)
        p = vector_to_array(F.col("_prob"))
        probs = {name: p[i] for i, name in enumerate(PROB_COLUMNS)}
        keep = [c for c in matrix.columns if c not in cols]
        out = pred.select(*keep, *[v.alias(k) for k, v in probs.items()],
                          category_name(F.col("_pred").cast("int")).alias("predicted_category"))
        return out.withColumn("confidence", F.greatest(*[F.col(n) for n in PROB_COLUMNS]))

    def coefficients(self) -> DataFrame:
        """Feature by class coefficients, ordered by each feature's largest |weight|.

        The matrix is classes x features, so it is small by construction.
        """
        from pyspark.sql import SparkSession
        spark = SparkSession.getActiveSession()
        m = self.lr.coefficientMatrix.toArray()
        rows = [(f, *[float(m[k][j]) for k in range(m.shape[0])]) for j, f in enumerate(self.features)]
        names = ["NoAction", "Cold", "Follow_Up", "Urgent"][: m.shape[0]]
        df = spark.createDataFrame(rows, ["feature", *names])
        big = F.greatest(*[F.abs(F.col(n)) for n in names])
        return df.orderBy(big.desc(), F.col("feature").asc())


def train_classifier(train: DataFrame, state: FeatureState, C_value: float = 1.0,
                     max_iter: int = 1000, tol: float = 1e-6, label: str = "noisy_category") -> TriageModel:
    """Fit the weighted multinomial model on the training rows of the matrix.

    ``train`` holds the feature columns and ``label``; MLlib makes one
    distributed pass over its cached instance blocks per iteration.
    """
    from jobsignal.operators.rules import category_code
    from jobsignal.session import materialize
    cols = state.feature_names
    # Written once: the moments, the class weights, the row count and every
    # iteration read this copy instead of re-running the plan behind it.
    train = materialize(assembled(train, cols).select("_values", label), "training_input")
    means, scales = vector_moments(train, cols)
    weights = class_weights(train, label).select(F.col("category").alias(label), "weight")
    sum_w = float(train.count())  # balanced weights sum to the training row count
    x = scaled(train, cols, means, scales).join(F.broadcast(weights), label, "left")
    meta = {"ml_attr": {"type": "nominal", "num_vals": len(C.CATEGORIES), "name": "_label"}}
    x = x.select("_features", "weight", category_code(F.col(label)).cast("double").alias("_label", metadata=meta))
    x = x.persist()
    axes = principal_axes(x, "_features", len(cols)) if sum_w > 1 else np.eye(len(cols))
    turn = PCAModel._create_from_java_class("org.apache.spark.ml.feature.PCAModel", "axes", _dense(axes), DenseVector(np.ones(len(cols))))
    turned = turn.transform(x, {turn.inputCol: "_features", turn.outputCol: "_along", turn.k: len(cols)}).drop("_features")
    lr = LogisticRegression(featuresCol="_along", labelCol="_label", weightCol="weight",
                            family="multinomial", regParam=1.0 / (C_value * sum_w), elasticNetParam=0.0,
                            standardization=False, fitIntercept=True, maxIter=max_iter, tol=tol)
    along = lr.fit(turned)
    x.unpersist()
    model = LogisticRegressionModel._create_from_java_class(
        "org.apache.spark.ml.classification.LogisticRegressionModel", along.uid,
        _dense(along.coefficientMatrix.toArray() @ axes.T), along.interceptVector, along.numClasses, True)
    return TriageModel(state=state, means=means, scales=scales, lr=model, C=C_value)
