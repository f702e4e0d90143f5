"""Reusable relational building blocks for the audit plans."""

from repairlens.operators.joins import anti_join, bag_difference, left_join_by, semi_join
from repairlens.operators.latest import latest_per_key

__all__ = ["anti_join", "bag_difference", "left_join_by", "semi_join", "latest_per_key"]
