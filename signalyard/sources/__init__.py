"""Readers for landing folders, binary recordings, stored tables and staged outputs."""
