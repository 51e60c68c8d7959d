"""Whole jobs assembled from the operators: upload ingestion, backfills and reports."""
