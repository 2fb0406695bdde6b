"""Reading, checking and conforming the monthly extracts."""

from .extracts import (
    EXTRACT_TABLES, POLICY_MONTH, Extracts, conform_basic_premiums, conform_mortality,
    conform_rider_premiums, conform_waiver_dates, month_filter, read_extracts, require_columns,
)
