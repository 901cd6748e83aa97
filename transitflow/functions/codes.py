"""Stop-event code decoding.

Codes are matched exactly: an unknown or missing code becomes NULL and the row
is kept, so that one bad code never loses a stop event.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Direction codes of the stop feed and their stored names.
DIRECTION_NAMES = {1: "Out", 0: "Back"}

# Service-key codes of the stop feed and their stored names.
SERVICE_KEY_NAMES = {"W": "Weekday", "S": "Saturday", "U": "Sunday"}

# Names used for trips whose route and direction are not known yet.
PLACEHOLDER_ROUTE = 0
PLACEHOLDER_DIRECTION = "NotDefined"

# Trip heading ``Trip -1`` loses its sign when the id is read, so it arrives as 1.
SENTINEL_TRIP_ID = 1


def decode_direction(code: Column) -> Column:
    """1 -> 'Out', 0 -> 'Back', anything else (null included) -> null."""
    result = None
    for value, name in DIRECTION_NAMES.items():
        result = (F.when(code == value, F.lit(name)) if result is None
                  else result.when(code == value, F.lit(name)))
    return result


def decode_service_key(code: Column) -> Column:
    """'W' -> 'Weekday', 'S' -> 'Saturday', 'U' -> 'Sunday', else null."""
    result = None
    for value, name in SERVICE_KEY_NAMES.items():
        result = (F.when(code == value, F.lit(name)) if result is None
                  else result.when(code == value, F.lit(name)))
    return result
