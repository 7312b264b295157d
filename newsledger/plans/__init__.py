"""Batch jobs that chain operators and write their results. Every job is safe to rerun after an interruption."""
