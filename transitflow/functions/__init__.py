"""Column -> Column building blocks shared by the operators."""

from transitflow.functions.calendar import (event_timestamp, operating_date, operating_day_text,
                                            seconds_after, service_key, timestamp_text,
                                            weekday_type)
from transitflow.functions.codes import decode_direction, decode_service_key
from transitflow.functions.colors import speed_band, speed_color

__all__ = [
    "event_timestamp", "operating_date", "operating_day_text", "seconds_after", "service_key",
    "timestamp_text", "weekday_type", "decode_direction", "decode_service_key", "speed_band",
]
