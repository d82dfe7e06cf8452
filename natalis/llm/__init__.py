"""Training-corpus operators: deduplication, decontamination, filters, tokens, packing.

Nothing else in the library imports this subpackage. Every operator takes a
DataFrame and the names of its id and text columns, reads only those columns, and
returns its results keyed by them, so other columns may have any name.
"""
