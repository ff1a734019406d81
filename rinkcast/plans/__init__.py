"""Batch jobs: each reads its inputs from given locations and writes tables and reports."""
