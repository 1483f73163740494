"""Column expressions shared by the operators: splitting, parsing, formatting."""

from linetally.functions.text import (
    fields,
    is_visible_file,
    strict_int,
    word_tokens,
)

__all__ = ["fields", "is_visible_file", "strict_int", "word_tokens"]
