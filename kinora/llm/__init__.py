"""Preparation of language-model training text: filters, deduplication, mixing, sharding and
token files over a ``documents`` table (doc_id, text, lang, source, n_chars)."""
