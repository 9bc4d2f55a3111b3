"""Reports for school administrators, built from the roster data."""
