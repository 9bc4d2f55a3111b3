"""Nested collections: the records related to each class, user, school, term and family."""
