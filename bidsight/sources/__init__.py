"""Declared-schema readers and writers, and the stored-page parser."""
