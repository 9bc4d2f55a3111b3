"""Multi-step jobs that publish the roster: install, refresh, merge and export."""
