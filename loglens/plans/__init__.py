"""Multi-step jobs: reports, table writes, iteration helpers."""
