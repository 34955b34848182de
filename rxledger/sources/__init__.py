"""Readers for the claims tables and files, and the report sinks."""
