"""Parameters of the named jobs (the values a deployment would configure)."""

from __future__ import annotations

from datetime import date, datetime, timezone

# Hot entities that the default listings and feeds are about.
REPO_ID = 7001201
ORG_ID = 6200001
USER_ID = 5100002

# The log window: 14 days of activity.
WINDOW_START = "2019-01-01T00:00:00Z"
WINDOW_END = "2019-01-15T00:00:00Z"
AS_OF = date(2019, 1, 15)
FIRST_DAY, LAST_DAY = date(2019, 1, 1), date(2019, 1, 14)
MANIFEST_START = datetime(2019, 1, 1, 0, tzinfo=timezone.utc)
MANIFEST_END = datetime(2019, 1, 15, 0, tzinfo=timezone.utc)

# Batches of merge_daily: events first arriving up to this file date are the
# stored rollup, later ones the delta.
MERGE_SPLIT_DAY = date(2019, 1, 7)

# Shared secret of the webhook deliveries.
WEBHOOK_SECRET = "wh-local-7f3a9c"

SHARDS = 3
