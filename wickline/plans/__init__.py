"""Batch jobs that move data between pipeline stages, and audit reports for each stage."""
