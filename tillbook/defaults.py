"""Default job parameters.

Jobs never derive their dates from the system clock, so every run is reproducible. When called without dates
they use a fixed as-of timestamp; the CLI passes the current time instead.
"""

from datetime import date, datetime

# Fixed as-of timestamp (UTC) and related dates.
AS_OF = datetime(2025, 4, 1, 14, 30)
FIRST_DATE = date(2024, 12, 1)
LAST_DATE = date(2025, 3, 31)
FORECAST_CUTOFF = date(2025, 3, 16)
SCORING_START = date(2025, 3, 1)
RETENTION_AS_OF = datetime(2026, 3, 1)

# Fallbacks for missing or invalid merchant settings.
TIMEZONE = "Asia/Seoul"
OPEN_TIME = "09:00"
CLOSE_TIME = "22:00"

# Fetch and load scheduling.
WINDOW_BUFFER_MINUTES = 60
CLOSE_DELAY_MINUTES = 60
LOOKBACK_DAYS = 2
LOOKBACK_YEARS = 5
END_OFFSET_DAYS = 1
RETRY_SECONDS = 3600
EARLIEST_FEED_DATE = date(2022, 1, 1)
