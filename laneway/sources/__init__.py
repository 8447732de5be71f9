"""Readers for the topic and archive tables, and the keyed-table store."""
