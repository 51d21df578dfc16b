"""Batch jobs that write data: export ingestion, the daily run, backfills and table upserts."""
