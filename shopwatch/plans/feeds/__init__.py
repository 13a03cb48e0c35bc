"""Raw feed ingestion, with data quality and lateness checks."""
