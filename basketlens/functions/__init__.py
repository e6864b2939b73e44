"""Column expressions shared by the operators: ratios, labels, CSV fields."""

from basketlens.functions.ratios import r4, r4_percent_text
from basketlens.functions.labels import (
    Cuts,
    basket_label,
    diversity_label,
    loyalty_label,
    speed_label,
)

__all__ = [
    "Cuts",
    "basket_label",
    "diversity_label",
    "loyalty_label",
    "r4",
    "r4_percent_text",
    "speed_label",
]
