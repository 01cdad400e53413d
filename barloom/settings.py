"""Market conventions that the loads and models use by default."""

from datetime import date

# Time zone of every ``_local`` column. It observes daylight saving time.
MARKET_ZONE = "America/New_York"

# Vendor request limits: history start date, maximum lookback for hourly equity bars, and
# maximum number of candles per response.
HISTORY_START = date(2017, 1, 1)
HOURLY_LOOKBACK_DAYS = 729
CANDLES_PER_REQUEST = 1000

# Hourly bars opening in [start, end) cover the exchange's 09:30 to 16:00 session.
SESSION_START_HOUR = 9
SESSION_END_HOUR = 16

# Window length of the long-term moving average.
AVERAGE_WEEKS = 200

# Decimal places of published figures.
MONEY_PLACES = 2
RATIO_PLACES = 4
