"""Prepare text corpora for training language models: filter, deduplicate, tokenize and store them.

The operators read ``doc_id`` and ``text`` and ignore other columns, regardless of name. Null text
is treated as empty, and invalid UTF-8 bytes as U+FFFD. Documents are always read in full, so task
memory scales with the longest document rather than with partition size.
"""
