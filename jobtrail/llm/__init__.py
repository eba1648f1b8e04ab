"""Operators for preparing language-model training text: counting, filtering, deduplication, packing.

Every operator takes a DataFrame with a ``doc_id`` and a ``text`` column (other columns are
ignored or carried, never required) and runs as Spark stages; tasks work on bounded Arrow
batches.  The modules stand alone: nothing else in the library imports them.
"""
