"""Roster read requests, executed individually or as one batch job over a request log."""
