"""Corpus preparation for language model training: filtering, deduplication, scanning and packing.

Operators take DataFrames with `doc_id` and `text` columns (`page_id`, `url` and `html` for web pages).
Extra input columns never collide with internal ones. Operators that decode text replace invalid UTF-8 with U+FFFD.
The `queries` module applies each operator to the tables in a directory.
"""
