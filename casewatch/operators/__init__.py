"""DataFrame-to-DataFrame operators; each runs unchanged on tables and stream batches."""
