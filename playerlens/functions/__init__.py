"""Column expressions shared by the metrics."""

from playerlens.functions.numeric import minutes_between, ratio, rounded_ratio, rounded_percent
from playerlens.functions.text import clean_text, lower_text, upper_nfc_text, WHITESPACE

__all__ = [
    "WHITESPACE", "clean_text", "lower_text", "upper_nfc_text",
    "minutes_between", "ratio", "rounded_ratio", "rounded_percent",
]
