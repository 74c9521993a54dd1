"""Marketplace constants: segments, upload origins and event types."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from shelfwatch.functions.columns import ColumnOrName, column

# The home segment is named after its country code; all other countries form the global segment.
HOME = "RU"
GLOBAL = "Global"
SEGMENTS = (HOME, GLOBAL)

# The channels through which a listing can be submitted.
UI_ORIGIN = "upload/ui"
API_ORIGIN = "upload/api"
MANUAL_ORIGIN = "update/manual"
ORIGINS = (UI_ORIGIN, API_ORIGIN, MANUAL_ORIGIN)

# Event types: SAVE for a published try, otherwise UPDATE or ERROR.
SAVE = "SAVE"
UPDATE = "UPDATE"
ERROR = "ERROR"
EVENT_TYPES = (SAVE, UPDATE, ERROR)


def market_segment(country: ColumnOrName) -> Column:
    """Map a country of production to its market segment. A null country maps to ``HOME``."""
    return F.when(column(country) != HOME, GLOBAL).otherwise(HOME)
