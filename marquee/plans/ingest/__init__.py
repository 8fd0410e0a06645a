"""Catalogue ingestion: extract records from fetched pages, parse landed records and load them."""
