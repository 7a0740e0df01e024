"""Ingest files delivered after the migration, quarantine bad rows and merge into the transaction tables."""
