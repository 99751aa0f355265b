"""Readers for raw log lines and landed tables."""
