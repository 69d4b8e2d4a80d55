"""Default dates and parameters for the named queries."""

from datetime import date

from ringlink.rules import DEFAULT_RULES

RUN_DAY = date(2018, 4, 17)
WINDOW_START = DEFAULT_RULES.window_start(RUN_DAY)
EARLIER_RUN_DAY = date(2018, 4, 1)
STORED_RUN_DAYS = (EARLIER_RUN_DAY, date(2018, 4, 16), RUN_DAY)
BACKTESTED_DAYS = (date(2018, 4, 14), date(2018, 4, 15), date(2018, 4, 16))
PREVIOUS_YEAR_END = date(2017, 12, 31)
LEGACY_RUN_DAY = date(2016, 12, 31)
NEW_MEMBERS_AFTER = date(2018, 2, 1)
COHORT_MONTH = date(2018, 3, 1)

SWEPT_THRESHOLDS = (60, 65, 70, 80)
KEY_SIZE_PERMILLES = (500, 900, 990, 999)
