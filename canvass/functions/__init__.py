"""Column functions: expressions over one survey answer."""

from canvass.functions.answers import answer_items, in_category, is_answered, is_missing, split_answers, trim_answer
from canvass.functions.numbers import double_text, format_value, is_decimal_text, to_exact_number, to_number

__all__ = [
    "answer_items",
    "double_text",
    "format_value",
    "in_category",
    "is_answered",
    "is_decimal_text",
    "is_missing",
    "split_answers",
    "to_exact_number",
    "to_number",
    "trim_answer",
]
