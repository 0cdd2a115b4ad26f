"""Operators that prepare text for language-model training: cleaning, deduplication, mixing, tokens.

Every operator takes DataFrames and returns DataFrames. Documents are rows with a unique ``doc_id``
and a ``text``; other columns pass through or are ignored as each docstring says.
"""
