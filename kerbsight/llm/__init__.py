"""Operators that prepare text for training language models.

Nothing else in the library depends on this package. It requires Python and the packages from the
`llm` extra on the executors.

A document table has an integer `doc_id` column and a `text` column. Unless an operator documents
otherwise, null text is treated as empty, invalid UTF-8 bytes are treated as U+FFFD, extra columns
pass through unchanged, and an input column with the same name as an output column is overwritten.
"""
