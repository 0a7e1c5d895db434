"""Column-level expressions: lenient parsing, safe arithmetic, rounding and formatting."""

from panelflow.functions.scalars import (
    MISSING_TOKENS,
    format_date,
    latest_date,
    null_tokens,
    parse_date,
    parse_number,
    rate_per,
    round_half_even,
    round_share,
    safe_ratio,
    truncate_int,
)

__all__ = [
    "MISSING_TOKENS",
    "format_date",
    "latest_date",
    "null_tokens",
    "parse_date",
    "parse_number",
    "rate_per",
    "round_half_even",
    "round_share",
    "safe_ratio",
    "truncate_int",
]
