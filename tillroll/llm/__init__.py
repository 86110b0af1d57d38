"""Corpus preparation for language-model training: deduplication, mixing, packing, filters and vector search.

Operators take and return DataFrames. Documents are rows of ``doc_id``,
``text``, ``lang``, ``source`` and ``n_chars``; ``tillroll.llm.queries`` applies
each operator to the stored tables.
"""
