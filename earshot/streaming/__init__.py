"""Streaming jobs. Each stores its checkpoint and published tables in a single folder."""
