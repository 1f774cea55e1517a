"""Reporting dates and churn horizons used by the predefined queries."""

from datetime import date

from lapsewatch.functions.dates import period_ends

LAST_OBSERVED_DAY = date(2026, 12, 31)
CURRENT_SNAPSHOT = date(2025, 12, 31)
COHORT_SNAPSHOT = date(2024, 12, 31)
LIFETIME_SNAPSHOT = date(2023, 12, 31)

MONTH_ENDS = period_ends("2021-01-01", LAST_OBSERVED_DAY, months=1)
QUARTER_ENDS = period_ends("2021-01-01", LAST_OBSERVED_DAY, months=3)
HALF_YEAR_ENDS = period_ends("2021-12-31", LAST_OBSERVED_DAY, months=6)
YEAR_ENDS = period_ends("2021-01-01", LAST_OBSERVED_DAY, months=12)
LABELLED_YEAR_ENDS = period_ends("2021-01-01", CURRENT_SNAPSHOT, months=12)

CHURN_HORIZONS = (90, 180, 365)
