"""Readers and writers: delivered birth files, registry pages, reference tables, text."""

from natalis.sources.tables import read_table

__all__ = ["read_table"]
