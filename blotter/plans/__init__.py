"""Batch jobs that chain operators, publish tables and report run summaries."""
