"""Readers and writers for season files, feature files, tables and reports."""
