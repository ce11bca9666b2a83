"""Readers for text dumps and stored tables, and atomic table writes."""
