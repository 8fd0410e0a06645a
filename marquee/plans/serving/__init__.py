"""Batch serving of recommendation, search and browsing requests."""
