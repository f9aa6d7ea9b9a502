"""Column expressions shared by the operators."""

from strataudit.functions.compare import any_differs, differs, orderable
from strataudit.functions.text import (
    all_present,
    byte_length,
    char_length,
    char_length_sql,
    col,
    is_text_type,
    key_text,
    load_date,
    key_text_sql,
    load_date_sql,
    md5_bucket_sql,
    shortest_double_sql,
    shortest_double_text,
    value_text,
    value_text_sql,
)

__all__ = [
    "all_present",
    "any_differs",
    "char_length_sql",
    "shortest_double_sql",
    "value_text_sql",
    "byte_length",
    "char_length",
    "col",
    "differs",
    "is_text_type",
    "key_text",
    "load_date",
    "key_text_sql",
    "load_date_sql",
    "md5_bucket_sql",
    "orderable",
    "shortest_double_text",
    "value_text",
]
