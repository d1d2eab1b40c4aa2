"""Default settings for the built-in queries. Callers can override them."""

from datetime import date

# Measure recency against a fixed date instead of the current date so that reruns are reproducible.
AS_OF = date(2019, 1, 1)
SEED = 42
WAREHOUSE_NAMESPACE = "warehouse"
TEXT_MODEL = "house-text-1"
