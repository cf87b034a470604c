"""Readers for clinical tables and crash-safe writers for results."""
