"""Batch jobs that read tables, apply the plans and write the results."""
