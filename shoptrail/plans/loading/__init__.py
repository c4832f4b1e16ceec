"""Ingestion of raw documents and dumps into the event collection."""
