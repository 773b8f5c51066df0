"""Batch jobs that take input and output paths, write their results and report run metrics."""
