"""Read-only data quality audits of the feeds, staging tables and star schema."""
