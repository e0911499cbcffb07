"""End-to-end batch jobs: warehouse load, table layout, KPI refresh and the pipelines that orchestrate them."""
