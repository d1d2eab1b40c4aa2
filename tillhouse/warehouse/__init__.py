"""Build and maintain the star schema: load, assign keys, backfill, conform, repair, copy, export."""
