"""Streaming jobs that update customer features and churn risk scores."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.churn.features import (
    add_up,
    distinct_customers,
    finish,
    order_contributions,
    session_contributions,
    ticket_contributions,
)
from tillhouse.churn.model import ChurnModel
from tillhouse.churn.scores import score_with_model
from tillhouse.operators.joins import skew_join
from tillhouse.runtime.paths import SharedPath
from tillhouse.runtime.scratch import materialize
from tillhouse.schemas import (
    CUSTOMER_FEATURES,
    CUSTOMER_IDENTITY,
    DOUBLE,
    LONG,
    TEXT,
    build_schema,
)
from tillhouse.sources.incremental import KeyedTable, upsert_by_key
from tillhouse.streaming.job import StreamJob

# The streams carry no customer attributes, and recency changes daily even without new events.
_NON_STREAMING_COLUMNS = ("name", "city", "segment", "days_since_last_order")

_FEATURES_SCHEMA = build_schema(
    **{
        f.name: f.dataType
        for f in CUSTOMER_FEATURES
        if f.name not in _NON_STREAMING_COLUMNS
    }
)
_SCORES_SCHEMA = build_schema(
    **dict.fromkeys(CUSTOMER_IDENTITY, TEXT),
    ticket_count=LONG,
    total_sessions=LONG,
    churn_risk_score=DOUBLE,
    risk_level=TEXT,
)


class CustomerFeaturesJob:
    """Maintains order, support and web features for every customer id seen in any stream."""

    def __init__(self, folder: SharedPath) -> None:
        self._figures = KeyedTable(
            folder, _FEATURES_SCHEMA, upsert_by_key("customer_id")
        )

    def job(
        self, orders: DataFrame, tickets: DataFrame, activity: DataFrame
    ) -> StreamJob:
        """Build a job that keeps one state row of totals per id and upserts only changed ids."""
        totals = add_up(
            [
                order_contributions(orders),
                ticket_contributions(tickets),
                session_contributions(activity),
            ]
        )
        return StreamJob(
            finish(totals), lambda df, _: self._figures.merge(df), stateful=True
        )

    def read(self) -> DataFrame:
        return self._figures.read()


class ChurnScoringJob:
    """Updates each customer's churn risk with a fixed model as tickets and sessions arrive."""

    def __init__(self, folder: SharedPath) -> None:
        self._scores = KeyedTable(
            folder, _SCORES_SCHEMA, upsert_by_key(*CUSTOMER_IDENTITY)
        )

    def job(
        self,
        tickets: DataFrame,
        activity: DataFrame,
        customers: DataFrame,
        model_folder: str,
    ) -> StreamJob:
        """Seed zero-event scores once and build a job that rescores the customers in each batch."""
        model = ChurnModel.load(model_folder)
        all_customers = materialize(distinct_customers(customers))

        def score(features: DataFrame) -> DataFrame:
            return score_with_model(model, features).select(*_SCORES_SCHEMA.names)

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            self._scores.merge(
                score(skew_join(all_customers, batch_df, "customer_id", how="inner"))
            )

        baseline_features = all_customers.withColumns(
            dict.fromkeys(model.inputs, F.lit(0))
        )
        self._scores.merge(score(baseline_features), source="starting scores")
        totals = add_up(
            [ticket_contributions(tickets), session_contributions(activity)]
        )
        return StreamJob(finish(totals), process_batch, stateful=True)

    def read(self) -> DataFrame:
        return self._scores.read()
