"""Prepare a text corpus for language model training: filtering, deduplication, tokenization and export.

Operators take a DataFrame with an integer `doc_id` and a string `text`. Unless documented otherwise, null text is
treated as empty, texts are not truncated, and ids may be null or duplicated. Requires the `tokenizers` package.
"""
