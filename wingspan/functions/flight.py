"""Column expressions for flight records: route key, calendar, delay classes.

The same expressions serve training, batch scoring and stream scoring, so a
request is featurised exactly like a historical flight.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Delay-class boundaries in minutes: below -15, [-15, 0), [0, 30), 30 and above.
DELAY_SPLITS = [float("-inf"), -15.0, 0.0, 30.0, float("inf")]

# Order of the nine slots of the model's feature vector.
FEATURE_COLUMNS = [
    "DepDelay", "Distance", "DayOfMonth", "DayOfWeek", "DayOfYear",
    "Carrier_index", "Origin_index", "Dest_index", "Route_index",
]

CATEGORY_COLUMNS = ["Carrier", "Origin", "Dest", "Route"]


def route_key(origin: str | Column = "Origin", dest: str | Column = "Dest") -> Column:
    """Origin, a hyphen, Dest; null when either side is null."""
    return F.concat(F.col(origin) if isinstance(origin, str) else origin, F.lit("-"),
                    F.col(dest) if isinstance(dest, str) else dest)


def calendar_columns(date_col: str = "FlightDate") -> dict[str, Column]:
    """Day of month, day of week (Sunday = 1) and day of year of a date."""
    d = F.col(date_col)
    return {
        "DayOfMonth": F.dayofmonth(d),
        "DayOfWeek": F.dayofweek(d),
        "DayOfYear": F.dayofyear(d),
    }


def delay_bucket(col: str | Column = "ArrDelay") -> Column:
    """Delay class 0.0-3.0 split at -15, 0 and 30 (lower bounds inclusive).

    A NaN delay fails the job instead of being silently classed.
    """
    c = F.col(col) if isinstance(col, str) else col
    return (
        F.when(F.isnan(c), F.raise_error(F.lit("NaN arrival delay cannot be classed")).cast("double"))
        .when(c < -15, F.lit(0.0))
        .when(c < 0, F.lit(1.0))
        .when(c < 30, F.lit(2.0))
        .when(c.isNotNull(), F.lit(3.0))
    )


def first_of_month(date_col: str = "FlightDate") -> Column:
    return F.trunc(F.col(date_col), "month")


def local_departure(date_col: str = "FlightDate", hhmm_col: str = "CRSDepTime") -> Column:
    """Scheduled local departure as a zone-less timestamp; 2400 is the next midnight.

    Null when the time is missing, outside 0..2400 or has minutes above 59.
    """
    t = F.col(hhmm_col)
    valid = t.isNotNull() & (t >= 0) & (t <= 2400) & ((t % 100) <= 59)
    minutes = F.floor(t / 100) * 60 + (t % 100)
    ts = F.to_timestamp_ntz(F.col(date_col).cast("string")) + F.make_dt_interval(F.lit(0), F.lit(0), minutes.cast("int"))
    return F.when(valid, ts)
