"""Data quality: declarative rules, rule evaluation and raw table profiling."""
