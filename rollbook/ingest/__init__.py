"""Ingestion of posted JSON payloads into the source tables, with a quarantine for rejected ones."""
