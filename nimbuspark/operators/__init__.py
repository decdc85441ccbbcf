"""Reusable DataFrame operators: top-1 per group, series changes, lookups."""

from nimbuspark.operators.change import change_from_previous
from nimbuspark.operators.lookups import restrict_to_locations, sized_broadcast
from nimbuspark.operators.ranking import keep_first, tie_break_order

__all__ = ["change_from_previous", "keep_first", "restrict_to_locations", "sized_broadcast",
           "tie_break_order"]
