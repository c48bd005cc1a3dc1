"""Readers and writers: given tables, bronze files, stage, history, catalog objects, paged HTTP."""
