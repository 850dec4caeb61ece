"""Defaults shared across jobs. Each job also accepts them as parameters."""

from datetime import date

# The year covered by the monthly arrival files.
REPORTING_YEAR = 2016

# Models train on arrivals before this date and score the rest.
TRAINING_END = date(REPORTING_YEAR, 10, 1)

# Travel mode codes used in i94mode.
BY_AIR, BY_SEA, BY_LAND = 1, 2, 3
TRAVEL_MODES = {BY_AIR: "Air", BY_SEA: "Sea", BY_LAND: "Land"}
