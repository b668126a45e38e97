"""Column helpers built only from Spark's built-in functions (JVM side, codegen friendly)."""

from footfall.functions.columns import (
    exact_mean,
    exact_sum,
    fixed_text,
    join_null_safe,
    micros,
    round_half_even,
    seconds_between,
    shortest_decimal_text,
    week_start,
)
from footfall.functions.text import NUMBER_PATTERN, ascii_digits, word_bounded

__all__ = [
    "exact_mean",
    "exact_sum",
    "NUMBER_PATTERN",
    "ascii_digits",
    "fixed_text",
    "join_null_safe",
    "micros",
    "round_half_even",
    "seconds_between",
    "shortest_decimal_text",
    "week_start",
    "word_bounded",
]
