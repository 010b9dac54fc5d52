"""Readers for the raw files and for the typed input tables."""
