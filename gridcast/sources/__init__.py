"""Readers, declared schemas, landing jobs and writers of the feeds."""
