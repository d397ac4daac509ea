"""Column expressions shared by the banking models: date arithmetic, NULL-safe
flags, rounded ratios and the business classifications."""

from ledgerline.functions.dates import days_between, months_between, years_between
from ledgerline.functions.logic import flag, nz, ratio, trim_spaces, clean_code

__all__ = ["days_between", "months_between", "years_between", "flag", "nz",
           "ratio", "trim_spaces", "clean_code"]
