"""Pure functions that build the daily star schema, SCD Type 2 histories and latest-day summary."""
