"""DataFrame operators: validation, deduplication, metrics and reports."""
