"""Storage for job output: published tables and scratch space on a shared file system."""
