"""Attributes derived from person records: email addresses, identifiers, grades and roles."""
