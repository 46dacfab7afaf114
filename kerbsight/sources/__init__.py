"""Readers and writers for CSV exports, models, and source, scratch and incremental tables."""
