"""Reduce the memory footprint of long-lived Python processes between pipeline steps."""

import pyarrow as pa


def release_unused_memory() -> None:
    """Return unused memory to the OS; the allocators would otherwise retain it indefinitely."""
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()
