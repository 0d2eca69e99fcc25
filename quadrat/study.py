"""Default study area and date range for the trip jobs."""

from __future__ import annotations

from datetime import date, datetime

from quadrat.functions.clock import SECONDS_PER_HOUR, DateRange
from quadrat.operators.grid import Grid

# Cells of 0.01 degrees over longitudes -74.50 to -73.70 and latitudes 40.50 to 40.90, by day of month.
CITY_CUBE = Grid(
    step=0.01, x_range=(-7450, -7370), y_range=(4050, 4090), z_range=(1, 31)
)
CITY_AREA = CITY_CUBE.plane

QUARTER = DateRange(date(2012, 1, 1), date(2012, 3, 31))

STREET_STEP = 0.001
STREET_HOURS = Grid(
    step=STREET_STEP,
    x_range=(-74500, -73700),
    y_range=(40500, 40900),
    z_range=(0, QUARTER.days * 24 - 1),
    origin=datetime(2012, 1, 1),
    step_seconds=SECONDS_PER_HOUR,
)

WORLD = Grid(step=0.01, x_range=(-18000, 17999), y_range=(-9000, 8999))

HOT_CELL_COUNT = 50
# Two-sided critical values of the standard normal distribution.
Z_SCORE_95 = 1.96
Z_SCORE_99 = 2.58
