"""DuckDB reference queries for the exactly reproducible outputs of ``pedalcast.plans.streams``.

Each query processes the full feed as a single batch.
"""

from pedalcast.plans import common_sql as common
from pedalcast.plans.common_sql import FEED_RIDES, KEYS, query

_FEED_PANEL = f"{FEED_RIDES}, {common.panel('live', 'feed_rides')}"

LANDED_RIDES = query(
    FEED_RIDES, f"SELECT ride_seq, {KEYS}, received_at, status FROM feed_rides_screened"
)
FEED_SERIES = query(_FEED_PANEL, f"SELECT {KEYS}, demand FROM live")
FEED_CONTEXT = query(_FEED_PANEL, "SELECT * FROM live_context")

FEED_DEMAND = query(
    FEED_RIDES,
    f"SELECT {KEYS}, count(*) AS demand, max(received_at) AS last_received_at FROM feed_rides GROUP BY ALL",
)

FORECAST_ERRORS = query(
    common.FITTED,
    common.SCORING_FEATURES,
    _FEED_PANEL,
    f"""SELECT city, hour_ts::DATE AS target_date, count(*) AS target_rows, sum(city_hour_mean) AS forecast_total,
        sum(coalesce(demand, 0))::BIGINT AS actual_total, avg(abs(city_hour_mean - coalesce(demand, 0))) AS mae
    FROM requests JOIN scoring_features USING (target_id) LEFT JOIN live_demand USING ({KEYS})
    WHERE status = 'ok' GROUP BY ALL""",
)
