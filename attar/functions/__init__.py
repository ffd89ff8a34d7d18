"""Column-expression helpers shared by the operators."""

from attar.functions.exprs import (
    day_first_date,
    div_round_half_even,
    first_match,
    money_sum,
    r1,
    r2,
    round_half_even,
    safe_div,
)

__all__ = [
    "day_first_date",
    "div_round_half_even",
    "first_match",
    "money_sum",
    "r1",
    "r2",
    "round_half_even",
    "safe_div",
]
