"""Data quality jobs for the feeds, the load and the fact table."""
