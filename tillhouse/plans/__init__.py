"""Job orchestration: the end-to-end pipeline from sheets to scores, and the dashboard refresh."""
