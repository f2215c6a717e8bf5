"""Column expressions: scope names, dates, money sums and tag parsing."""

from costlake.functions.dates import month_start, usage_date_to_date, utc_date, week_start
from costlake.functions.money import money_sum
from costlake.functions.scopes import safe_file_name, scope_list, scope_name

__all__ = ["month_start", "usage_date_to_date", "utc_date", "week_start", "money_sum",
           "safe_file_name", "scope_list", "scope_name"]
