"""Column expressions: exact rounding, calendar parts, text and display formats."""

from salesmart.functions.calendar import (calendar_parts, local_time, period_label,
                                          quarter_index, to_day)
from salesmart.functions.formatting import format_amount, verdict
from salesmart.functions.numeric import ratio_half_even, safe_ratio
from salesmart.functions.text import equal_ignore_case, fold_spelling, present, spelling_key

__all__ = [
    "calendar_parts", "equal_ignore_case", "local_time", "fold_spelling", "format_amount",
    "period_label", "present", "quarter_index", "ratio_half_even", "safe_ratio",
    "spelling_key", "to_day", "verdict",
]
