"""Churn prediction: learn each customer's probability of leaving.

A Spark ML pipeline (median imputation, bands of age, product count and
zero balance, one-hot encoding, scaling and a regularised logistic
regression) is trained on the customers that are not held out and scores
the held-out ones. Missing values are imputed or given their own category,
never dropped. The fitted pipeline is saved so later exports can be scored
with ``score_customers``.

Churn rises and falls with age and jumps with three or more products, so
those enter as bands next to their raw values; a linear model over them
ranks customers as well as boosted trees do here, and its optimiser makes
at most ``max_iter`` passes over the cached training rows, each a single
distributed aggregate, where boosting makes a pass per tree level.
"""

from __future__ import annotations

import datetime as dt
import math
import uuid

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import (Bucketizer, Imputer, OneHotEncoder, StandardScaler, StringIndexer,
                                VectorAssembler)
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from retailscope.functions.numeric import nan_to_null
from retailscope.session import use_utc, warehouse_dir
from retailscope.sources.tables import load

LABEL = "exited"
CATEGORICAL = ["geography", "gender"]
NUMERIC = ["credit_score", "age", "tenure", "balance", "num_of_products", "has_cr_card",
           "is_active_member", "estimated_salary"]


def held_out(customer_id: Column) -> Column:
    """Customers whose id is divisible by 5 are held out of training."""
    return (customer_id % 5) == 0


def _features(customers: DataFrame) -> DataFrame:
    cols = [F.col("customer_id")]
    cols += [F.coalesce(F.col(c), F.lit("(missing)")).alias(c) for c in CATEGORICAL]
    cols += [nan_to_null(F.col(c).cast("double")).alias(c) for c in NUMERIC]
    cols += [F.col(LABEL).cast("double").alias("label")]
    return customers.select(*cols)


# Band edges: five-year age bands from 30 to 65, product counts 1 / 2 / 3 /
# 4+, and zero against positive balance.
AGE_EDGES = [-math.inf, 30, 35, 40, 45, 50, 55, 60, 65, math.inf]
PRODUCT_EDGES = [-math.inf, 1.5, 2.5, 3.5, math.inf]
BALANCE_EDGES = [-math.inf, 0.5, math.inf]


def churn_pipeline(reg_param: float = 0.01, max_iter: int = 100) -> Pipeline:
    """Imputation, banding, encoding, scaling and a logistic regression."""
    imputed = [f"{c}_f" for c in NUMERIC]
    bands = ["age_band", "products_band", "balance_band"]
    encoded = [f"{c}_v" for c in CATEGORICAL] + [f"{b}_v" for b in bands]
    stages = [
        Imputer(inputCols=NUMERIC, outputCols=imputed, strategy="median"),
        Bucketizer(splitsArray=[AGE_EDGES, PRODUCT_EDGES, BALANCE_EDGES],
                   inputCols=["age_f", "num_of_products_f", "balance_f"], outputCols=bands, handleInvalid="keep"),
        StringIndexer(inputCols=CATEGORICAL, outputCols=[f"{c}_i" for c in CATEGORICAL], handleInvalid="keep"),
        OneHotEncoder(inputCols=[f"{c}_i" for c in CATEGORICAL] + bands, outputCols=encoded, handleInvalid="keep"),
        VectorAssembler(inputCols=imputed + encoded, outputCol="raw_features", handleInvalid="keep"),
        StandardScaler(inputCol="raw_features", outputCol="features"),
        LogisticRegression(featuresCol="features", labelCol="label", regParam=reg_param, maxIter=max_iter),
    ]
    return Pipeline(stages=stages)


def train_churn_model(customers: DataFrame) -> PipelineModel:
    """Fit the pipeline on customers that are not held out and have a label."""
    train = _features(customers).filter(~held_out(F.col("customer_id")) & F.col("label").isNotNull())
    return churn_pipeline().fit(train)


def score_customers(model: PipelineModel, customers: DataFrame) -> DataFrame:
    """``(customer_id, churn_probability)`` for every row of ``customers``."""
    scored = model.transform(_features(customers))
    return scored.select("customer_id", vector_to_array("probability")[1].alias("churn_probability"))


def churn_prediction(customers: DataFrame, model_path: str) -> DataFrame:
    """Train on the non-held-out customers, save the model, score the held-out ones.

    ``model_path`` must not exist yet. The held-out customers are scored by
    the model as loaded back from ``model_path``: what is kept is what
    scored, and the loaded model carries no training summary (which holds
    the session and cannot be shipped to executors once the session has
    used ``observe``).
    """
    train_churn_model(customers).write().save(model_path)
    return score_customers(PipelineModel.load(model_path), customers.filter(held_out(F.col("customer_id"))))


def churn_prediction_job(spark: SparkSession, source_dir: str, model_path: str | None = None) -> DataFrame:
    """Train and score; without ``model_path`` the model goes to a new folder per run."""
    use_utc(spark)
    if model_path is None:
        run = f"{dt.datetime.now(dt.timezone.utc):%Y%m%dT%H%M%S}-{uuid.uuid4().hex[:8]}"
        model_path = f"{warehouse_dir(spark).rstrip('/')}/retailscope/models/churn/{run}"
    return churn_prediction(load(spark, source_dir, "churn_customers"), model_path)
