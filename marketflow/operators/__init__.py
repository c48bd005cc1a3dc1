"""DataFrame -> DataFrame transforms; no I/O."""
