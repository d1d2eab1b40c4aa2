"""Job runtime utilities: Spark sessions, shared storage paths and concurrent Spark actions."""
