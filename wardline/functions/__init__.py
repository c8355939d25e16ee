"""Column expressions shared by the plans: exact rounding, time arithmetic,
text normalisation and JSON procedure-list parsing."""

from wardline.functions.columns import (
    blank_to_null, iso_text, like_contains, micros_between, minutes_between, month_text,
    ntz_literal, ratio_half_away, trim_space,
)
from wardline.functions.procedure_json import parse_lines, procedure_list_json

__all__ = ["blank_to_null", "iso_text", "like_contains", "micros_between", "minutes_between", "month_text",
           "ntz_literal", "parse_lines", "procedure_list_json", "ratio_half_away", "trim_space"]
