"""Web archives (WARC, ISO 28500): the record format, a Spark data source, and deduplication with revisit records."""
