"""Sources and sinks: the readings topic, saved API replies, published messages."""

from isotherm.sources.replies import (
    read_observation_replies,
    read_station_replies,
)
from isotherm.sources.topic import (
    arrival_cuts,
    deliver,
    publish_messages,
    read_messages,
    read_messages_stream,
    read_published,
)

__all__ = [
    "arrival_cuts",
    "deliver",
    "publish_messages",
    "read_messages",
    "read_messages_stream",
    "read_observation_replies",
    "read_published",
    "read_station_replies",
]
