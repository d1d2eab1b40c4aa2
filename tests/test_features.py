from datetime import date, timedelta
from decimal import Decimal
from itertools import permutations

from pyspark.sql import functions as F

from tests.support.compare import assert_matches_sql, collect_multiset
from tests.support.spark import create_df
from tillhouse.churn import features, queries
from tillhouse.churn.dataset import encode_segment, build_training_set
from tillhouse.churn.labels import compute_churn_history, label_churn
from tillhouse.crosscheck import render_sql
from tillhouse.schemas import CUSTOMERS, ORDERS, TICKETS
from tillhouse.sources.inputs import read_inputs
from tillhouse.streaming.replay import split_into_batches

AS_OF = date(2020, 6, 1)


def customers(spark, *ids):
    return create_df(
        spark, CUSTOMERS, *({"customer_id": customer_id} for customer_id in ids)
    )


def test_churn_requires_an_order_and_365_inactive_days(spark):
    days_inactive = {"on time": 364, "lapsed": 365, "post-dated": -3}
    orders = [
        {"customer_id": cid, "order_date": AS_OF - timedelta(n)}
        for cid, n in days_inactive.items()
    ]
    contributions = [features.order_contributions(create_df(spark, ORDERS, *orders))]
    df = label_churn(
        features.aggregate_features(
            customers(spark, *days_inactive, "never"), contributions, AS_OF
        )
    )
    assert set(
        df.select("customer_id", "days_since_last_order", "churned").collect()
    ) == {
        ("on time", 364, 0),
        ("lapsed", 365, 1),
        ("post-dated", -3, 0),
        ("never", 0, 0),
    }


def test_avg_satisfaction_handles_missing_tickets_and_ratings(spark):
    ratings = [
        ("unrated", None),
        ("unrated", float("nan")),
        ("rated", 4.0),
        ("rated", None),
    ]
    tickets = [
        {"customer_id": cid, "satisfaction_score": score} for cid, score in ratings
    ]
    contributions = [features.ticket_contributions(create_df(spark, TICKETS, *tickets))]
    df = features.aggregate_features(
        customers(spark, "none", "unrated", "rated"), contributions
    )
    actual = dict(df.select("customer_id", "avg_satisfaction").collect())
    assert actual == {"none": 0, "unrated": 3, "rated": 4}


def test_revenue_is_not_multiplied_by_quantity_or_duplicate_customers(spark):
    orders = [
        {"customer_id": cid, "quantity": 3, "price": Decimal(10)} for cid in ("A", None)
    ]
    contributions = [features.order_contributions(create_df(spark, ORDERS, *orders))]
    df = features.aggregate_features(customers(spark, "A", "A", None), contributions)
    assert collect_multiset(df.select("customer_id", "total_spent")) == {
        ("A", 10): 1,
        (None, 0): 1,
    }


def test_segment_codes(spark):
    segments_df = create_df(
        spark, "segment string", *zip(["Premium", "Basic", "premium", "Trial", None])
    )
    assert [row.segment_code for row in encode_segment(segments_df).collect()] == [
        1,
        2,
        0,
        0,
        0,
    ]


def test_applying_order_batches_is_commutative_and_idempotent(spark, folder, awkward):
    orders_df = read_inputs(spark, awkward).orders
    expected_df = features.finish(
        features.add_up([features.order_contributions(orders_df)]), AS_OF
    )
    batches = dict(zip("ab", split_into_batches(orders_df, 2)))
    for first, second in permutations(batches):
        totals = features.order_totals_table(folder / first)
        batch_names = (first, first, second, first)
        applied = [
            features.apply_order_batch(totals, name, batches[name])
            for name in batch_names
        ]
        assert applied == [True, False, True, False]
        assert collect_multiset(
            features.finish(totals.read(), AS_OF)
        ) == collect_multiset(expected_df)


def test_churn_history_tracks_churn_and_reactivation(spark):
    order_dates = [date(2017, 3, 1), date(2018, 4, 1)]
    orders_df = create_df(
        spark, ORDERS, *({"customer_id": "A", "order_date": day} for day in order_dates)
    )
    history_df = compute_churn_history(
        customers(spark, "A"), orders_df, date(2018, 2, 1), date(2018, 5, 1)
    )
    assert sorted(history_df.collect()) == [
        (date(2018, 2, 1), 1, 0, 0, 0),
        (date(2018, 3, 1), 1, 1, 1, 0),
        (date(2018, 4, 1), 1, 1, 0, 0),
        (date(2018, 5, 1), 1, 0, 0, 1),
    ]


def test_training_set_matches_sql_and_holds_out_exactly_one_fifth(spark, awkward):
    df = queries.churn_training_set(spark, awkward)
    assert_matches_sql(df.drop("split"), render_sql("labelled_inputs"), awkward)
    assert df.filter(F.col("split") == "test").count() == (df.count() + 4) // 5


def test_split_depends_only_on_customer_identity(spark, awkward):
    def collect_split(df):
        return collect_multiset(
            build_training_set(df, seed=42).select("customer_id", "name", "split")
        )

    df = queries.build_customer_features(spark, awkward)
    assert collect_split(df) == collect_split(
        df.repartition(7).withColumn("checkouts", F.lit(9))
    )
