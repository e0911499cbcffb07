"""Data profiling, key validation and audits of data quality issues and cleaning results."""
