"""Column-expression helpers shared by the operators."""

from workforce.functions.flags import is_no, is_yes, normalized_yes_no, indicator
from workforce.functions.rounding import round_ratio, round_ratio_half_even

__all__ = [
    "is_no",
    "is_yes",
    "normalized_yes_no",
    "indicator",
    "round_ratio",
    "round_ratio_half_even",
]
