"""Batch jobs that incrementally update stored tables from the order and line item change feeds."""
