"""Readers of landed tables and parsers of landed documents."""
