"""Attribute each customer's churn score to the model's input features.

The predicted churn probability changes at each split along a tree's decision path. Attributing each
change to the split feature and averaging over the trees gives contributions that sum exactly to the
customer's probability minus the baseline (average) probability.
"""

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.churn.model import ChurnModel
from tillhouse.churn.scores import score_with_model
from tillhouse.churn.trees import FlattenedForest
from tillhouse.operators.frames import alias_columns
from tillhouse.schemas import CUSTOMER_IDENTITY


def with_contributions(model: ChurnModel, df: DataFrame) -> DataFrame:
    """Add `contributions`: each feature's contribution to the probability, in model input order."""
    forest = FlattenedForest.of(model.nodes(df.sparkSession))
    num_features = len(model.inputs)

    @F.arrow_udf("array<double>")
    def compute_contributions(inputs: pa.Array) -> pa.Array:
        contributions = forest.contributions(
            inputs.flatten().to_numpy().reshape(-1, num_features)
        )
        return pa.FixedSizeListArray.from_arrays(
            contributions.ravel(), num_features
        ).cast(pa.list_(pa.float64()))

    return df.withColumn(
        "contributions", compute_contributions(F.array(*model.input_columns()))
    )


def get_top_risk_drivers(
    model: ChurnModel, features_df: DataFrame, top_n: int = 3
) -> DataFrame:
    """Return the `top_n` features that contribute most to each customer's score, one per row.

    Features that lower the score appear only if needed to reach `top_n`, with `raises_score` false.
    """

    def build_risk_driver(index: int, name: str) -> Column:
        points = F.col("contributions")[index] * 100
        value = F.col(name).cast("double")
        return F.struct(
            *alias_columns(
                points_added=points, feature=F.lit(name), customer_value=value
            )
        )

    risk_drivers = F.array(
        *(build_risk_driver(index, name) for index, name in enumerate(model.inputs))
    )
    top_drivers = F.posexplode(F.slice(F.sort_array(risk_drivers, asc=False), 1, top_n))
    customer_columns = [*CUSTOMER_IDENTITY, "churn_risk_score", "risk_level"]
    return (
        with_contributions(model, score_with_model(model, features_df))
        .select(*customer_columns, top_drivers.alias("place", "sign"))
        .select(
            *customer_columns,
            (F.col("place") + 1).alias("rank_no"),
            "sign.feature",
            "sign.customer_value",
            "sign.points_added",
            (F.col("sign.points_added") > 0).alias("raises_score"),
        )
    )
