"""Warehouse jobs: dimensions, facts, reports, analyses, staging and the nightly run."""
