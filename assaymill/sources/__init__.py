"""Readers and writers: structure files, tables, training records and run artefacts."""
