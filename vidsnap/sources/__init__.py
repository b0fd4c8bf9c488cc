"""Readers for the job's tables and stored files."""
