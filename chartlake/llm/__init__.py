"""Operators that prepare a text corpus for training a language model.

Inputs have the columns ``doc_id`` and ``text``, plus ``source`` for source-aware operators.
Unless documented otherwise, null text is treated as empty, long texts are never truncated, extra
columns are ignored regardless of their names, and empty input produces empty output.
"""
