"""Raw extract readers and output table storage."""
