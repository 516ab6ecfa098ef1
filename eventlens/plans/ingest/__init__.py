"""Jobs that ingest raw feeds into typed tables and report rejected or missing records."""
