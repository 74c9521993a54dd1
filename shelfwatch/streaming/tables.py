"""Registry of tables written only by streams, used by warehouse-wide maintenance jobs."""

from shelfwatch.sources.warehouse import ATTEMPTS, BACKFILL_EVENTS, CHANGE_LOG
from shelfwatch.streaming import (
    alerts,
    cascade,
    expiry,
    lateness,
    live,
    sellers,
    upserts,
    views,
    windows,
)

_ADDITIVE_TABLES = (ATTEMPTS, CHANGE_LOG, views.CALENDAR, views.TICK_METRICS)

STREAM_TABLES = (
    BACKFILL_EVENTS,
    alerts.EVALUATIONS,
    cascade.ACTIVITY,
    expiry.LATE_FACTS,
    *(lateness.PUNCTUALITY, lateness.COUNTED_ITEMS),
    *(live.INBOX, live.HISTORY, live.DIGESTS, live.SELLERS),
    *(sellers.SELLER_TRIES, sellers.SELLER_ACTIVITY, sellers.SELLER_METRICS),
    *(upserts.CURRENT_EVENTS, upserts.PAIRS),
    *(views.CALENDAR, views.TICK_METRICS),
    *(windows.TRY_WINDOWS, windows.COUNTED_TRIES),
    *(
        state_spec
        for spec in _ADDITIVE_TABLES
        for state_spec in views.get_state_table_specs(spec.name)
    ),
)
