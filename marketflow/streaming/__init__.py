"""Structured Streaming versions of the marts and validators, restartable from their checkpoints."""
