"""Column expressions: keys, text cleaning and calendar fields."""

from starmart.functions.keys import surrogate_key
from starmart.functions.text import is_present

__all__ = ["is_present", "surrogate_key"]
