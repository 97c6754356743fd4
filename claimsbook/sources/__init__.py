"""Readers of the landed raw tables, files and archives."""
