"""Models that suggest missing crosswalk mappings, trained on the existing ones."""
