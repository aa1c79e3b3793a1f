"""Read-only data quality checks and summaries of the feed, the hospital tables and the export."""
