"""Corpus preprocessing for language model training: filtering, deduplication, scanning, tokenization and sharding.

Operators take a DataFrame of documents with an integer ``doc_id`` and a ``text`` column. Unless documented
otherwise, null text is treated as empty, text is never truncated, and empty input produces empty output.
Extra columns pass through, but any with the same name as an output column are overwritten.

Nothing else in the library depends on this package.
"""
