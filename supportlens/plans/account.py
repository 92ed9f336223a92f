"""Settings of the help-desk account whose exports the jobs read, and report dates.

The tier custom field and the bot's user name are specific to the account;
the dates are the report instants the scheduled jobs run for.
"""

from __future__ import annotations

import datetime as dt

from supportlens.config import ReportSettings

# Custom field id of the customer tier, and the assistant bot's exact user name.
ACCOUNT = ReportSettings(tier_field_id=360004417731, bot_name="Orbit | Desk Assistant")

# Instant of the weekly report over the version logs (a Monday, midnight).
WEEKLY_AS_OF = dt.datetime(2025, 3, 31)
# Instant of the weekly report once the newest landed pages are included.
PAGES_AS_OF = dt.datetime(2025, 4, 7)
# Cursor of the incremental read: 2025-01-01T00:00:00Z as epoch seconds.
CHANGED_SINCE = 1735689600

# Start time of a run that only looks at tickets changed since: 2025-03-01T00:00:00Z.
RUN_START = 1740787200
# Past instant for the point-in-time snapshot.
SNAPSHOT_AS_OF = dt.datetime(2025, 1, 1)
# Month whose weekly reports are published as a batch.
PUBLISH_MONTH = (2025, 3)
