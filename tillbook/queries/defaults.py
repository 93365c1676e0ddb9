"""Default query arguments."""

import datetime

PRODUCT = "Tavrino Oat Drink"
DAY = datetime.date(2022, 1, 14)
FORECAST_START = datetime.date(2022, 1, 1)
