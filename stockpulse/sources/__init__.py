"""Readers of the raw tables and writers of the job tables."""
