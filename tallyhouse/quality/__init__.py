"""Data quality checks for the sources, the fact table and the reports."""
