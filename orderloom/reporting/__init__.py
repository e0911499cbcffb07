"""Standard reports: fact tables, eight business questions, KPIs and dashboard tables."""
