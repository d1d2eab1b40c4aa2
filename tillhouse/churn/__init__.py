"""Customer feature engineering, churn modelling and risk scoring."""
