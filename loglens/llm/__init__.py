"""Operators for preparing language-model training text at scale.

Each module holds one operator and the job that applies it to the stored
tables. Documents are ``(doc_id, text, lang, source, n_chars)``; extra columns
pass through where an operator returns documents. Nothing outside this package
imports it.
"""
