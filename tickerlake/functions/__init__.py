"""Column-level functions: pure expressions, all JVM-side built-ins."""

from tickerlake.functions.bars import cast_bar_types, nan_to_null, normalize_ticker
from tickerlake.functions.dates import date_offset, iso_date, month_key
from tickerlake.functions.display import fill_missing_return, flag_label, ratio_to_percent, to_percent
from tickerlake.functions.indicators import annualize, golden_cross, price_to_sma
from tickerlake.functions.returns import log_return, price_change, simple_return

__all__ = [
    "annualize", "cast_bar_types", "date_offset", "fill_missing_return",
    "flag_label", "golden_cross", "iso_date", "log_return", "month_key",
    "nan_to_null", "normalize_ticker", "price_change", "price_to_sma",
    "ratio_to_percent", "simple_return", "to_percent",
]
