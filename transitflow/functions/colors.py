"""The speed map's colour ramp and speed bands.

Between two ramp stops each channel is interpolated linearly; below the first
stop or above the last the end colour applies.  Channels are rounded to the
nearest integer, halves up.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Colour ramp of the speed map: (speed in m/s, (red, green, blue)).
SPEED_RAMP = [
    (0.0, (244, 32, 4)),
    (4.0, (244, 32, 4)),
    (7.0, (209, 83, 4)),
    (10.0, (245, 183, 121)),
    (15.0, (249, 249, 71)),
    (20.0, (4, 244, 32)),
]

# Speed bands of the ramp: (label, lower bound inclusive, upper bound exclusive).
SPEED_BANDS = [
    ("0-4", 0.0, 4.0),
    ("4-7", 4.0, 7.0),
    ("7-10", 7.0, 10.0),
    ("10-15", 10.0, 15.0),
    ("15-20", 15.0, 20.0),
    ("20+", 20.0, None),
]


def _channel(speed: Column, index: int) -> Column:
    first_speed, first_colour = SPEED_RAMP[0]
    last_speed, last_colour = SPEED_RAMP[-1]
    expr = F.when(speed <= first_speed, F.lit(float(first_colour[index])))
    for (lo, lo_rgb), (hi, hi_rgb) in zip(SPEED_RAMP, SPEED_RAMP[1:]):
        if hi == lo:
            continue
        slope = (hi_rgb[index] - lo_rgb[index]) / (hi - lo)
        expr = expr.when(speed <= hi, F.lit(float(lo_rgb[index])) + (speed - F.lit(lo)) * F.lit(slope))
    expr = expr.otherwise(F.lit(float(last_colour[index])))
    return F.floor(expr + F.lit(0.5)).cast("int")


def speed_color(speed: Column) -> Column:
    """Struct ``(r, g, b)`` of the ramp colour for ``speed``; null for null speed."""
    return F.when(speed.isNotNull(), F.struct(
        _channel(speed, 0).alias("r"), _channel(speed, 1).alias("g"), _channel(speed, 2).alias("b")))


def speed_band(speed: Column) -> Column:
    """Label of the ramp band holding ``speed``; 'null' for a null speed."""
    expr = F.when(speed.isNull(), F.lit("null"))
    for label, lo, hi in SPEED_BANDS:
        cond = speed >= lo if hi is None else (speed >= lo) & (speed < hi)
        expr = expr.when(cond, F.lit(label))
    return expr
