"""Behaviour segment labels.

The first matching rule wins and bounds are inclusive.  Labels are output
data and keep their historical spelling ("LOYALITY").
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

# Label texts, as they appear in reports.
HIGH_LOYALTY, MEDIUM_LOYALTY, LOW_LOYALTY = "HIGH LOYALITY", "MEDIUM LOYALITY", "LOW LOYALITY"
HIGH_BASKET, MEDIUM_BASKET, LOW_BASKET = "HIGH BASKET SIZE", "MEDIUM BASKET SIZE", "LOW BASKET SIZE"
HIGH_EXPLORER, MODERATE_EXPLORER, LOW_EXPLORER = "HIGH EXPLORER", "MODERATE EXPLORER", "LOW EXPLORER"
FAST_BUYERS, REGULAR_BUYERS, SLOW_BUYERS = "FAST BUYERS", "REGULAR BUYERS", "SLOW BUYERS"


@dataclass(frozen=True)
class Cuts:
    """Segment thresholds.  Defaults are the standard business rules."""

    loyalty_high: float = 0.6      # reorder ratio >= this is high loyalty
    loyalty_medium: float = 0.3
    basket_high: float = 15.0      # mean basket >= this is a high basket
    basket_medium: float = 8.0
    diversity_high: int = 10       # distinct departments >= this is a high explorer
    diversity_medium: int = 5
    speed_fast: float = 7.0        # mean gap <= this is a fast buyer
    speed_regular: float = 14.0
    churn_days: float = 30.0       # a gap of at least this many days flags churn


DEFAULT_CUTS = Cuts()


def loyalty_label(ratio: Column, cuts: Cuts = DEFAULT_CUTS) -> Column:
    return (F.when(ratio >= cuts.loyalty_high, HIGH_LOYALTY)
            .when(ratio >= cuts.loyalty_medium, MEDIUM_LOYALTY)
            .otherwise(LOW_LOYALTY))


def basket_label(mean_basket: Column, cuts: Cuts = DEFAULT_CUTS) -> Column:
    return (F.when(mean_basket >= cuts.basket_high, HIGH_BASKET)
            .when(mean_basket >= cuts.basket_medium, MEDIUM_BASKET)
            .otherwise(LOW_BASKET))


def diversity_label(departments: Column, cuts: Cuts = DEFAULT_CUTS) -> Column:
    return (F.when(departments >= cuts.diversity_high, HIGH_EXPLORER)
            .when(departments >= cuts.diversity_medium, MODERATE_EXPLORER)
            .otherwise(LOW_EXPLORER))


def speed_label(mean_gap: Column, cuts: Cuts = DEFAULT_CUTS) -> Column:
    return (F.when(mean_gap <= cuts.speed_fast, FAST_BUYERS)
            .when(mean_gap <= cuts.speed_regular, REGULAR_BUYERS)
            .otherwise(SLOW_BUYERS))
