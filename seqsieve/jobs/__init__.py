"""Batch jobs that write results. Each can be rerun after an interruption."""
