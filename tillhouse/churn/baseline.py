"""Logistic regression baseline showing whether each feature raises or lowers the odds of churn."""

import math

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.churn.dataset import MODEL_INPUTS
from tillhouse.churn.model import require_both_classes
from tillhouse.operators.statistics import z_scores
from tillhouse.runtime.jobs import create_local_df
from tillhouse.schemas import DOUBLE, TEXT, build_schema


def odds_ratios(labelled: DataFrame, penalty: float = 0.005) -> DataFrame:
    """Return the churn odds ratio for a one standard deviation increase in each feature.

    Fits an L2-regularised logistic regression that minimises mean log loss plus `penalty` times the
    sum of squared weights. The intercept is not penalised. `labelled` is scanned more than once.
    """
    require_both_classes(labelled)
    feature_columns = {name: F.col(name) for name in MODEL_INPUTS}
    scaled_df = labelled.select(
        *z_scores(labelled, feature_columns, sample=True), "churned"
    )
    train_df = VectorAssembler(
        inputCols=list(feature_columns), outputCol="features"
    ).transform(scaled_df)
    regression = LogisticRegression(
        labelCol="churned",
        regParam=2 * penalty,
        standardization=False,
        tol=1e-12,
        maxIter=500,
    )
    model = regression.fit(train_df)
    weights = dict(
        zip(feature_columns, model.coefficients.toArray()), intercept=model.intercept
    )
    return create_local_df(
        labelled.sparkSession,
        [(term, math.exp(weight)) for term, weight in weights.items()],
        build_schema(term=TEXT, odds_ratio=DOUBLE),
    )
