"""Operators that turn raw text into training data for language models.

Each module holds one operator with its own interface; ``queries`` applies them
to the ``documents`` table with production parameters. A null text counts as an
empty one everywhere, extra columns are ignored or passed through, and repeated
rows are kept as separate rows unless a docstring says otherwise.
"""
