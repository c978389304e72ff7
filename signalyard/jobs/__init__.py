"""Batch jobs that process files from the landing zone into staged tables, exports or the archive."""
