"""Column expressions shared by the operators: parsing, exact rounding and
the tail probabilities of the rank test."""

from immunotally.functions.arith import exact_percentage
from immunotally.functions.parsing import is_missing, missing_to_null, whole_number
from immunotally.functions.stats import erfc, exact_mann_whitney_p, normalise_population

__all__ = [
    "erfc",
    "exact_mann_whitney_p",
    "exact_percentage",
    "is_missing",
    "missing_to_null",
    "normalise_population",
    "whole_number",
]
