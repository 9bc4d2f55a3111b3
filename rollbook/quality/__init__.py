"""Data quality checks for the source tables, the crosswalk and the published entities."""
