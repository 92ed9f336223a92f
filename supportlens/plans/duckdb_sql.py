"""The jobs' results restated as DuckDB SQL over the same tables.

Each constant computes what the job of the same name returns, over views named
after the tables (``ticket_versions``, ``metric_set_versions``,
``user_versions``, ``export_pages``, ``report_periods``). They are an
independent second implementation that the tests compare the Spark jobs with.
Counts use ``count(*) FILTER``, ratios divide by ``nullif(d, 0)`` so that an
empty divisor gives NULL.
"""

from __future__ import annotations

from supportlens.plans.account import ACCOUNT

BOT = ACCOUNT.bot_name.replace("'", "''")
TIER_ID = ACCOUNT.tier_field_id
HUMAN = ACCOUNT.human_group

# A version time as an instant, and as the wall-clock digits of the text.
_INSTANT = "(try_cast({c} AS TIMESTAMPTZ) AT TIME ZONE 'UTC')"
_WALL = "try_cast(regexp_replace({c}, '(Z|[+-][0-9]{{2}}(:?[0-9]{{2}})?)$', '') AS TIMESTAMP)"


def instant(c: str) -> str:
    return _INSTANT.format(c=c)


def wall(c: str) -> str:
    return _WALL.format(c=c)


def newest(key: str, source: str) -> str:
    """SELECT of the newest version per key from ``source``."""
    return (
        f"SELECT * FROM {source} QUALIFY row_number() OVER (PARTITION BY {key} "
        f"ORDER BY {instant('updated_at')} DESC NULLS FIRST, page_seq DESC, page_pos DESC) = 1"
    )


def customer_type(c: str = "custom_fields", field_id: int = TIER_ID) -> str:
    return (
        f"CASE WHEN json_valid({c}) THEN json_extract_string(list_filter("
        f"CASE WHEN json_type({c}::JSON) = 'ARRAY' THEN json_extract({c}::JSON, '$[*]') ELSE [{c}::JSON] END, "
        f"lambda x: json_type(x) = 'OBJECT' AND json_type(x, 'id') IN ('UBIGINT', 'BIGINT') "
        f"AND json_extract(x, 'id')::VARCHAR = '{field_id}')[1], 'value') END"
    )


_DURATIONS = (
    "reply_time_in_minutes",
    "first_resolution_time_in_minutes",
    "full_resolution_time_in_minutes",
    "agent_wait_time_in_minutes",
    "requester_wait_time_in_minutes",
    "on_hold_time_in_minutes",
)


def snapshot_ctes(
    tickets: str = "ticket_versions", metrics: str = "metric_set_versions", users: str = "user_versions", prefix: str = ""
) -> str:
    """CTEs ending in ``{prefix}snapshot`` over the given ticket, metric set and user sources."""
    durations = ", ".join(f"m.{d}" for d in _DURATIONS)
    p = prefix
    return f"""
{p}lt AS ({newest('id', tickets)}),
{p}live AS (SELECT * EXCLUDE (subject, raw_subject, description) FROM {p}lt WHERE status IS DISTINCT FROM 'deleted'),
{p}lm AS ({newest('ticket_id', metrics)}),
{p}lu AS ({newest('id', users)}),
{p}snapshot AS (
  SELECT t.id AS ticket_id, {wall('t.updated_at')} AS updated_at, t.created_at, t.status, t.assignee_id,
         t.requester_id, t.group_id, t.priority, t.channel, t.satisfaction_rating, t.custom_fields, t.tags,
         m.id AS metric_set_id, m.created_at AS metric_created_at, {wall('m.updated_at')} AS metric_updated_at,
         m.solved_at, m.assigned_at, m.replies, m.reopens, {durations},
         u.id AS assignee_user_id, u.name
  FROM {p}live t LEFT JOIN {p}lm m ON t.id = m.ticket_id LEFT JOIN {p}lu u ON t.assignee_id = u.id
)"""


def facts_ctes(
    start: str | None, end: str | None, snapshot: str = "snapshot", bot: str = BOT, tier_id: int = TIER_ID, keys: str = ""
) -> str:
    """CTEs ``scoped`` and ``facts`` over a snapshot CTE for the window [start, end].

    Without a window, ``facts`` holds every snapshot ticket. ``keys`` are columns to carry along.
    """
    where = "" if start is None else f"WHERE (solved_ts >= {start} AND solved_ts <= {end}) OR NOT done"
    return f"""
scoped AS (
  SELECT *, {wall('solved_at')} AS solved_ts, coalesce(status IN ('closed', 'solved'), false) AS done
  FROM {snapshot}
),
facts AS (
  SELECT {keys}{", " if keys else ""}ticket_id, status, name, solved_ts, satisfaction_rating.score AS satisfaction_score,
         {customer_type(field_id=tier_id)} AS customer_type, replies,
         reply_time_in_minutes.business / 60.0 AS reply_time_in_hours,
         first_resolution_time_in_minutes.business / 60.0 AS first_resolution_time_in_hours,
         full_resolution_time_in_minutes.business / 60.0 AS full_resolution_time_in_hours,
         agent_wait_time_in_minutes.business / 60.0 AS agent_wait_time_in_hours,
         requester_wait_time_in_minutes.business / 60.0 AS requester_wait_time_in_hours,
         CASE WHEN name = '{bot}' THEN name ELSE '{HUMAN}' END AS assignee_group,
         done,
         reply_time_in_minutes.business AS reply_m,
         requester_wait_time_in_minutes.business AS requester_wait_m,
         agent_wait_time_in_minutes.business AS agent_wait_m,
         full_resolution_time_in_minutes.business AS full_resolution_m
  FROM scoped
  {where}
)"""


_QUALITY_AGGS = """
         count(*) FILTER (WHERE customer_type = 'enterprise') AS enterprise_tickets,
         count(*) FILTER (WHERE customer_type = 'teams') AS teams_tickets,
         count(*) FILTER (WHERE satisfaction_score = 'good') AS good_ratings,
         count(*) FILTER (WHERE satisfaction_score = 'bad') AS bad_ratings,
         count(*) FILTER (WHERE satisfaction_score = 'offered') AS offered,
         count(*) FILTER (WHERE replies = 1) AS one_touch,
         count(*) AS n,
         sum(reply_m) AS reply_s, count(reply_m) AS reply_c,
         sum(requester_wait_m) AS rw_s, count(requester_wait_m) AS rw_c,
         sum(agent_wait_m) AS aw_s, count(agent_wait_m) AS aw_c,
         sum(full_resolution_m) AS fr_s, count(full_resolution_m) AS fr_c"""

_QUALITY_COLUMNS = """
       enterprise_tickets, teams_tickets, good_ratings, bad_ratings,
       100.0 * good_ratings / nullif(good_ratings + bad_ratings, 0) AS satisfaction_percentage,
       100.0 * (good_ratings + bad_ratings) / nullif(good_ratings + bad_ratings + offered, 0) AS percentage_tickets_rated,
       100.0 * one_touch / nullif(n, 0) AS one_touch_percentage,
       reply_s::DOUBLE / nullif(reply_c, 0) / 60 AS avg_first_reply_time,
       rw_s::DOUBLE / nullif(rw_c, 0) / 60 AS avg_requester_wait_time,
       aw_s::DOUBLE / nullif(aw_c, 0) / 60 AS avg_last_assignment_to_resolution_time,
       fr_s::DOUBLE / nullif(fr_c, 0) / 60 AS avg_full_resolution_time"""


def agent_report_select(facts: str = "facts", keys: str = "") -> str:
    k = f"{keys}, " if keys else ""
    return f"""
SELECT {k}name, n AS solved_tickets, {_QUALITY_COLUMNS}
FROM (SELECT {k}name, {_QUALITY_AGGS} FROM {facts} WHERE done AND name IS NOT NULL GROUP BY ALL)"""


def team_report_select(facts: str = "facts", keys: tuple[str, ...] = ()) -> str:
    k = "".join(f"{c}, " for c in keys)
    wk = "".join(f"w.{c}, " for c in keys)
    on = "".join(f"w.{c} = q.{c} AND " for c in keys)
    return f"""
SELECT {wk}w.assignee_group, w.solved_tickets, w.backlog_tickets, w.open_tickets, w.pending_tickets,
       q.enterprise_tickets, q.teams_tickets, q.good_ratings, q.bad_ratings, q.satisfaction_percentage,
       q.percentage_tickets_rated, q.one_touch_percentage, q.avg_first_reply_time, q.avg_requester_wait_time,
       q.avg_last_assignment_to_resolution_time, q.avg_full_resolution_time
FROM (SELECT {k}assignee_group,
             count(*) FILTER (WHERE status IN ('solved', 'closed')) AS solved_tickets,
             count(*) FILTER (WHERE status IN ('open', 'pending')) AS backlog_tickets,
             count(*) FILTER (WHERE status = 'open') AS open_tickets,
             count(*) FILTER (WHERE status = 'pending') AS pending_tickets
      FROM {facts} GROUP BY ALL) w
LEFT JOIN (SELECT {k}assignee_group, {_QUALITY_COLUMNS}
           FROM (SELECT {k}assignee_group, {_QUALITY_AGGS} FROM {facts} WHERE done GROUP BY ALL)) q
  ON {on}w.assignee_group = q.assignee_group"""


_WEEK = ("TIMESTAMP '2025-03-24 00:00:00'", "TIMESTAMP '2025-03-31 00:00:00'")
_CAL_WEEK = ("TIMESTAMP '2025-03-24 00:00:00'", "TIMESTAMP '2025-03-30 00:00:00'")


def _with(*ctes: str) -> str:
    return "WITH " + ",".join(ctes)


_SNAP_FACTS = _with(snapshot_ctes(), facts_ctes(*_WEEK))

# ---- snapshot jobs -------------------------------------------------------

LATEST_TICKETS_SQL = newest("id", "ticket_versions")
LATEST_USERS_SQL = newest("id", "user_versions")
LATEST_METRIC_SETS_SQL = newest("ticket_id", "metric_set_versions")
LIVE_TICKETS_SQL = (
    f"SELECT * EXCLUDE (subject, raw_subject, description) FROM ({LATEST_TICKETS_SQL}) "
    "WHERE status IS DISTINCT FROM 'deleted'"
)
DELETED_TICKETS_SQL = f"""
SELECT l.id, {wall('l.updated_at')} AS deleted_at, l.page_seq, l.page_pos, v.versions
FROM ({LATEST_TICKETS_SQL}) l
JOIN (SELECT id, count(DISTINCT (page_seq, page_pos)) AS versions FROM ticket_versions GROUP BY id) v USING (id)
WHERE l.status = 'deleted'"""
ASSIGNEE_NAMES_SQL = f"SELECT id, name FROM ({LATEST_USERS_SQL})"
TICKETS_WITH_METRICS_SQL = f"""
SELECT t.id AS ticket_id, t.status, m.id AS metric_set_id, m.solved_at, m.replies
FROM ({LIVE_TICKETS_SQL}) t LEFT JOIN ({LATEST_METRIC_SETS_SQL}) m ON t.id = m.ticket_id"""
TICKETS_WITH_ASSIGNEE_SQL = f"""
SELECT t.id AS ticket_id, t.assignee_id, u.id AS assignee_user_id, u.name
FROM ({LIVE_TICKETS_SQL}) t LEFT JOIN ({LATEST_USERS_SQL}) u ON t.assignee_id = u.id"""
TICKETS_CHANGED_SINCE_SQL = (
    f"SELECT * FROM ticket_versions WHERE {instant('updated_at')} >= TIMESTAMP '2025-01-01 00:00:00'"
)
TICKET_SNAPSHOT_SQL = _with(snapshot_ctes()) + " SELECT * FROM snapshot"
SNAPSHOT_STATUS_COUNTS_SQL = _with(snapshot_ctes()) + " SELECT status, count(*) AS tickets FROM snapshot GROUP BY status"

_UNTIL = f"WHERE {instant('updated_at')} <= TIMESTAMP '2025-01-01 00:00:00'"
SNAPSHOT_AT_SQL = (
    _with(
        f"tv AS (SELECT * FROM ticket_versions {_UNTIL})",
        f"mv AS (SELECT * FROM metric_set_versions {_UNTIL})",
        f"uv AS (SELECT * FROM user_versions {_UNTIL})",
        snapshot_ctes("tv", "mv", "uv"),
    )
    + " SELECT ticket_id, updated_at, status, assignee_id, metric_set_id, solved_at, replies, name FROM snapshot"
)

CHANGED_TICKETS_SNAPSHOT_SQL = (
    _with(
        f"tv AS (SELECT * FROM ticket_versions WHERE {instant('updated_at')} >= TIMESTAMP '2025-03-01 00:00:00')",
        snapshot_ctes(tickets="tv"),
    )
    + " SELECT * FROM snapshot"
)
_TIMED_VERSIONS = f"""
v AS (SELECT id, status, assignee_id, {instant('updated_at')} AS moment FROM ticket_versions
      WHERE moment IS NOT NULL AND id IN (SELECT id FROM ({LIVE_TICKETS_SQL}))
      QUALIFY row_number() OVER (PARTITION BY id, moment ORDER BY page_seq DESC, page_pos DESC) = 1)"""
TICKET_STATUS_HISTORY_SQL = _with(_TIMED_VERSIONS) + """,
s AS (SELECT id, status, moment FROM v WINDOW w AS (PARTITION BY id ORDER BY moment)
      QUALIFY row_number() OVER w = 1 OR status IS DISTINCT FROM lag(status) OVER w)
SELECT id AS ticket_id, status, moment AS started_at, lead(moment) OVER w AS ended_at,
       date_diff('microsecond', moment, lead(moment) OVER w) / 3600000000.0 AS hours
FROM s WINDOW w AS (PARTITION BY id ORDER BY moment)"""
TICKET_HANDOFFS_SQL = _with(_TIMED_VERSIONS) + f""",
s AS (SELECT id, assignee_id, moment FROM v WHERE assignee_id IS NOT NULL
      QUALIFY assignee_id IS DISTINCT FROM lag(assignee_id) OVER (PARTITION BY id ORDER BY moment)),
h AS (SELECT id, lag(assignee_id) OVER w AS giver, assignee_id AS taker, date_diff('microsecond', lag(moment) OVER w, moment) AS held
      FROM s WINDOW w AS (PARTITION BY id ORDER BY moment))
SELECT giver AS from_assignee_id, taker AS to_assignee_id, f.name AS from_name, t.name AS to_name,
       count(*) AS handoffs, count(DISTINCT h.id) AS tickets, sum(held) / count(*) / 3600000000.0 AS avg_hours_held
FROM h LEFT JOIN ({ASSIGNEE_NAMES_SQL}) f ON f.id = giver LEFT JOIN ({ASSIGNEE_NAMES_SQL}) t ON t.id = taker
WHERE giver IS NOT NULL GROUP BY ALL"""
REPEAT_CONTACTS_SQL = _with(snapshot_ctes()) + f""",
c AS (SELECT ticket_id, requester_id, {wall('created_at')} AS created FROM snapshot),
s AS (SELECT ticket_id, requester_id, name, {wall('solved_at')} AS solved FROM snapshot
      WHERE status IN ('solved', 'closed') AND name IS NOT NULL AND requester_id IS NOT NULL AND solved IS NOT NULL),
f AS (SELECT DISTINCT s.ticket_id FROM s JOIN c ON c.requester_id = s.requester_id AND c.ticket_id <> s.ticket_id
      AND c.created > s.solved AND c.created <= s.solved + INTERVAL 7 DAY)
SELECT name, count(*) AS solved_tickets, count(f.ticket_id) AS followed_up_tickets, 100.0 * count(f.ticket_id) / count(*) AS repeat_percentage
FROM s LEFT JOIN f USING (ticket_id) GROUP BY name"""

# ---- report jobs ---------------------------------------------------------

REPORT_SCOPE_SQL = (
    _with(snapshot_ctes(), facts_ctes(*_WEEK))
    + f""" SELECT ticket_id, status, solved_ts, done FROM scoped
WHERE (solved_ts >= {_WEEK[0]} AND solved_ts <= {_WEEK[1]}) OR NOT done"""
)
TICKET_FACTS_SQL = _SNAP_FACTS + """ SELECT ticket_id, status, name, solved_ts, satisfaction_score, customer_type,
  replies, reply_time_in_hours, first_resolution_time_in_hours, full_resolution_time_in_hours,
  agent_wait_time_in_hours, requester_wait_time_in_hours, assignee_group FROM facts"""
AGENT_REPORT_SQL = _SNAP_FACTS + agent_report_select()
TEAM_REPORT_SQL = _SNAP_FACTS + team_report_select()
TEAM_WORKLOAD_SQL = _SNAP_FACTS + """
SELECT assignee_group,
       count(*) FILTER (WHERE status IN ('solved', 'closed')) AS solved_tickets,
       count(*) FILTER (WHERE status IN ('open', 'pending')) AS backlog_tickets,
       count(*) FILTER (WHERE status = 'open') AS open_tickets,
       count(*) FILTER (WHERE status = 'pending') AS pending_tickets
FROM facts GROUP BY assignee_group"""
TEAM_QUALITY_SQL = _SNAP_FACTS + f"""
SELECT assignee_group, {_QUALITY_COLUMNS}
FROM (SELECT assignee_group, {_QUALITY_AGGS} FROM facts WHERE done GROUP BY assignee_group)"""
AGENT_SOLVED_SATISFACTION_SQL = _SNAP_FACTS + """
SELECT name, count(*) AS solved_tickets,
       100.0 * count(*) FILTER (WHERE satisfaction_score = 'good')
         / nullif(count(*) FILTER (WHERE satisfaction_score IN ('good', 'bad')), 0) AS satisfaction_percentage
FROM facts WHERE done AND name IS NOT NULL GROUP BY name"""
HUMAN_TEAM_REPORT_SQL = f"SELECT * FROM ({TEAM_REPORT_SQL}) WHERE assignee_group = '{HUMAN}'"
_SNAP_CAL_FACTS = _with(snapshot_ctes(), facts_ctes(*_CAL_WEEK))
CALENDAR_WEEK_AGENT_REPORT_SQL = _SNAP_CAL_FACTS + agent_report_select()
CALENDAR_WEEK_TEAM_REPORT_SQL = _SNAP_CAL_FACTS + team_report_select()
TIER_KPIS_SQL = _SNAP_FACTS + """
SELECT customer_type, count(*) AS solved_tickets,
       count(*) FILTER (WHERE satisfaction_score = 'good') AS good_ratings,
       count(*) FILTER (WHERE satisfaction_score = 'bad') AS bad_ratings,
       100.0 * count(*) FILTER (WHERE satisfaction_score = 'good')
         / nullif(count(*) FILTER (WHERE satisfaction_score IN ('good', 'bad')), 0) AS satisfaction_percentage,
       100.0 * count(*) FILTER (WHERE replies = 1) / count(*) AS one_touch_percentage,
       sum(reply_m)::DOUBLE / nullif(count(reply_m), 0) / 60 AS avg_first_reply_time
FROM facts WHERE done GROUP BY customer_type"""
AGENT_BACKLOG_SQL = _SNAP_FACTS + """
SELECT name, count(*) FILTER (WHERE status = 'open') AS open_tickets,
       count(*) FILTER (WHERE status = 'pending') AS pending_tickets,
       count(*) FILTER (WHERE status IN ('open', 'pending')) AS backlog_tickets
FROM facts WHERE name IS NOT NULL GROUP BY name"""
CUSTOMER_TIERS_SQL = f"SELECT id AS ticket_id, {customer_type()} AS customer_type FROM ({LIVE_TICKETS_SQL})"
BUSINESS_HOURS_SQL = f"""
SELECT ticket_id,
       reply_time_in_minutes.business AS reply_minutes,
       first_resolution_time_in_minutes.business AS first_resolution_minutes,
       full_resolution_time_in_minutes.business AS full_resolution_minutes,
       agent_wait_time_in_minutes.business AS agent_wait_minutes,
       requester_wait_time_in_minutes.business AS requester_wait_minutes,
       reply_time_in_minutes.business / 60.0 AS reply_hours,
       first_resolution_time_in_minutes.business / 60.0 AS first_resolution_hours,
       full_resolution_time_in_minutes.business / 60.0 AS full_resolution_hours,
       agent_wait_time_in_minutes.business / 60.0 AS agent_wait_hours,
       requester_wait_time_in_minutes.business / 60.0 AS requester_wait_hours
FROM ({LATEST_METRIC_SETS_SQL})"""
SOLVED_PER_WEEK_BY_AGENT_SQL = _with(snapshot_ctes()) + f"""
SELECT name, date_trunc('week', {wall('solved_at')}) AS week_start, count(*) AS solved_tickets,
       count(*) FILTER (WHERE satisfaction_rating.score = 'good') AS good_ratings,
       count(*) FILTER (WHERE satisfaction_rating.score = 'bad') AS bad_ratings
FROM snapshot
WHERE status IN ('closed', 'solved') AND name IS NOT NULL AND solved_at IS NOT NULL
GROUP BY ALL"""

# ---- period list jobs ----------------------------------------------------

_BOUNDS = """
bounds AS (
  SELECT period_id, as_of, "window",
         CASE "window" WHEN 'trailing_week' THEN as_of - INTERVAL 7 DAY
                       WHEN 'previous_calendar_week' THEN as_of - to_days(CAST(isodow(as_of) + 6 AS INTEGER)) END AS period_start,
         CASE "window" WHEN 'trailing_week' THEN as_of
                       WHEN 'previous_calendar_week' THEN as_of - to_days(CAST(isodow(as_of) + 6 AS INTEGER)) + INTERVAL 6 DAY END AS period_end
  FROM report_periods
)"""

REPORT_PERIOD_LABELS_SQL = _with(_BOUNDS) + """
SELECT period_id, "window", period_start, period_end,
       strftime(period_start, '%Y-%m-%d') AS start_label, strftime(period_end, '%Y-%m-%d') AS end_label,
       'Support Team Metrics (' || strftime(period_start, '%Y-%m-%d') || ' - ' || strftime(period_end, '%Y-%m-%d') || ')' AS title
FROM bounds"""

_ALL_FACTS = _with(snapshot_ctes(), facts_ctes(None, None), _BOUNDS)

AGENT_REPORT_HISTORY_SQL = _ALL_FACTS + """,
pf AS (SELECT b.period_id, b.as_of, f.* FROM facts f JOIN bounds b
       ON b."window" = 'trailing_week' AND f.solved_ts >= b.period_start AND f.solved_ts <= b.period_end)
""" + agent_report_select("pf", "period_id, as_of")

TEAM_REPORT_HISTORY_SQL = _ALL_FACTS + """,
pf AS (SELECT b.period_id, b."window", f.* FROM facts f JOIN bounds b
       ON (f.solved_ts >= b.period_start AND f.solved_ts <= b.period_end) OR NOT f.done)
""" + team_report_select("pf", ("period_id", '"window"'))

PUBLISH_WEEKLY_REPORTS_SQL = _ALL_FACTS + """,
pf AS (SELECT strftime(b.as_of, '%Y-%m-%d') AS period_end, f.* FROM facts f JOIN bounds b
       ON b."window" = 'trailing_week' AND b.as_of >= TIMESTAMP '2025-03-01' AND b.as_of < TIMESTAMP '2025-04-01'
       AND ((f.solved_ts >= b.period_start AND f.solved_ts <= b.period_end) OR NOT f.done))
""" + team_report_select("pf", ("period_end",))


def _published(moment: str, as_of: str) -> str:
    """What readers see of the publication of one week."""
    end = f"TIMESTAMP '{as_of}'"
    head = f"'{moment}' AS moment, '{{}}' AS report, {{}} AS group_name, {end} AS period_end, solved_tickets"
    with_facts = _with(snapshot_ctes(), facts_ctes(f"{end} - INTERVAL 7 DAY", end))
    return f"""
SELECT {head.format('agent', 'name')}, NULL::BIGINT AS backlog_tickets, NULL::BIGINT AS open_tickets, NULL::BIGINT AS pending_tickets,
       * EXCLUDE (name, solved_tickets) FROM ({with_facts} {agent_report_select()})
UNION ALL
SELECT {head.format('team', 'assignee_group')}, * EXCLUDE (assignee_group, solved_tickets) FROM ({with_facts} {team_report_select()})"""


PUBLISH_REPORTS_TOGETHER_SQL = _published("after_stop", "2025-03-24") + "\nUNION ALL" + _published("after_rerun", "2025-03-31")

WEEKLY_BACKLOG_TREND_SQL = f"""
WITH p AS (SELECT period_id, as_of FROM report_periods WHERE "window" = 'trailing_week'),
v AS (SELECT id, status, page_seq, page_pos, {instant('updated_at')} AS t FROM ticket_versions),
s AS (SELECT p.period_id, p.as_of, v.status FROM p JOIN v ON v.t IS NOT NULL AND v.t <= p.as_of
      QUALIFY row_number() OVER (PARTITION BY p.period_id, v.id ORDER BY v.t DESC, v.page_seq DESC, v.page_pos DESC) = 1)
SELECT p.period_id, p.as_of,
       count(s.status) FILTER (WHERE s.status = 'open') AS open_tickets,
       count(s.status) FILTER (WHERE s.status = 'pending') AS pending_tickets,
       count(s.status) FILTER (WHERE s.status IN ('open', 'pending')) AS backlog_tickets
FROM p LEFT JOIN s ON p.period_id = s.period_id GROUP BY p.period_id, p.as_of"""

_WEEKS = "p AS (SELECT period_id, as_of FROM report_periods WHERE \"window\" = 'trailing_week')"


def newest_at(key: str, source: str) -> str:
    """SELECT of the newest version per period of ``p`` and key, from what was dated by its end."""
    return (
        f"SELECT p.period_id, p.as_of, v.* FROM p JOIN {source} v ON {instant('v.updated_at')} <= p.as_of "
        f"QUALIFY row_number() OVER (PARTITION BY p.period_id, v.{key} "
        f"ORDER BY {instant('v.updated_at')} DESC, v.page_seq DESC, v.page_pos DESC) = 1"
    )


WEEKLY_BACKLOG_BY_GROUP_SQL = f"""
WITH {_WEEKS}, t AS ({newest_at('id', 'ticket_versions')}), u AS ({newest_at('id', 'user_versions')}),
g AS (SELECT unnest(['{BOT}', '{HUMAN}']) AS assignee_group),
s AS (SELECT t.period_id, t.status, CASE WHEN u.name = '{BOT}' THEN '{BOT}' ELSE '{HUMAN}' END AS assignee_group
      FROM t LEFT JOIN u ON t.period_id = u.period_id AND t.assignee_id = u.id)
SELECT p.period_id, p.as_of, g.assignee_group,
       count(*) FILTER (WHERE s.status = 'open') AS open_tickets,
       count(*) FILTER (WHERE s.status = 'pending') AS pending_tickets,
       count(*) FILTER (WHERE s.status IN ('open', 'pending')) AS backlog_tickets
FROM p CROSS JOIN g LEFT JOIN s ON s.period_id = p.period_id AND s.assignee_group = g.assignee_group
GROUP BY ALL"""


def _grouped_at(periods: str) -> str:
    """Every ticket's status and assignee group at the instants of ``periods``."""
    t, u = (newest_at("id", source).replace("FROM p JOIN", f"FROM {periods} p JOIN") for source in ("ticket_versions", "user_versions"))
    return (
        f"SELECT t.period_id, t.id, t.status, CASE WHEN t.status IN ('open', 'pending') THEN "
        f"CASE WHEN u.name = '{BOT}' THEN '{BOT}' ELSE '{HUMAN}' END END AS backlog "
        f"FROM ({t}) t LEFT JOIN ({u}) u ON t.period_id = u.period_id AND t.assignee_id = u.id"
    )


BACKLOG_MOVEMENTS_SQL = f"""
WITH {_WEEKS}, starts AS (SELECT period_id, as_of - INTERVAL 7 DAY AS as_of FROM p),
g AS (SELECT unnest(['{BOT}', '{HUMAN}']) AS assignee_group),
m AS (SELECT n.period_id, w.id IS NOT NULL AS known, w.backlog AS was, n.backlog AS now, n.status
      FROM ({_grouped_at('p')}) n LEFT JOIN ({_grouped_at('starts')}) w ON n.period_id = w.period_id AND n.id = w.id)
SELECT p.period_id, p.as_of, assignee_group, count(*) FILTER (WHERE was = assignee_group) AS opening_backlog,
       count(*) FILTER (WHERE now = assignee_group AND NOT known) AS new_tickets,
       count(*) FILTER (WHERE now = assignee_group AND was != now) AS moved_in,
       count(*) FILTER (WHERE now = assignee_group AND known AND was IS NULL) AS returned_tickets,
       count(*) FILTER (WHERE was = assignee_group AND status IN ('solved', 'closed')) AS solved_tickets,
       count(*) FILTER (WHERE was = assignee_group AND was != now) AS moved_out,
       count(*) FILTER (WHERE was = assignee_group AND now IS NULL AND coalesce(status NOT IN ('solved', 'closed'), true)) AS other_out,
       count(*) FILTER (WHERE now = assignee_group) AS closing_backlog
FROM p CROSS JOIN g LEFT JOIN m ON m.period_id = p.period_id GROUP BY ALL"""

_AS_SENT = _with(
    _WEEKS,
    f"t AS ({newest_at('id', 'ticket_versions')})",
    f"m AS ({newest_at('ticket_id', 'metric_set_versions')})",
    f"u AS ({newest_at('id', 'user_versions')})",
    """sent AS (
  SELECT t.period_id, t.as_of, t.id AS ticket_id, t.status, t.satisfaction_rating, t.custom_fields,
         m.solved_at, m.replies, m.* LIKE '%_in_minutes', u.name
  FROM t LEFT JOIN m ON m.period_id = t.period_id AND m.ticket_id = t.id
  LEFT JOIN u ON u.period_id = t.period_id AND u.id = t.assignee_id
  WHERE t.status IS DISTINCT FROM 'deleted')""",
    facts_ctes("as_of - INTERVAL 7 DAY", "as_of", "sent", keys="period_id, as_of"),
    f"sent_agents AS ({agent_report_select(keys='period_id, as_of')})",
    f"sent_teams AS ({team_report_select(keys=('period_id', 'as_of'))})",
)
WEEKLY_REPORTS_AS_SENT_SQL = _AS_SENT + """
SELECT period_id, 'agent' AS report, name AS group_name, as_of - INTERVAL 7 DAY AS period_start, as_of AS period_end,
       solved_tickets, NULL::BIGINT AS backlog_tickets, NULL::BIGINT AS open_tickets, NULL::BIGINT AS pending_tickets,
       * EXCLUDE (period_id, as_of, name, solved_tickets) FROM sent_agents
UNION ALL
SELECT period_id, 'team', assignee_group, as_of - INTERVAL 7 DAY, as_of, solved_tickets, backlog_tickets, open_tickets,
       pending_tickets, * EXCLUDE (period_id, as_of, assignee_group, solved_tickets, backlog_tickets, open_tickets, pending_tickets)
FROM sent_teams"""
REPORT_CORRECTIONS_SQL = _AS_SENT + f""", agents_now AS ({AGENT_REPORT_HISTORY_SQL}),
b AS (SELECT period_id, name, coalesce(s.solved_tickets, 0) AS solved_tickets_sent, coalesce(n.solved_tickets, 0) AS solved_tickets_now,
             coalesce(s.good_ratings, 0) AS good_ratings_sent, coalesce(n.good_ratings, 0) AS good_ratings_now,
             coalesce(s.bad_ratings, 0) AS bad_ratings_sent, coalesce(n.bad_ratings, 0) AS bad_ratings_now,
             s.satisfaction_percentage AS satisfaction_percentage_sent, n.satisfaction_percentage AS satisfaction_percentage_now
      FROM sent_agents s FULL JOIN agents_now n USING (period_id, name))
SELECT period_id, as_of, b.* EXCLUDE (period_id) FROM b JOIN p USING (period_id)
WHERE solved_tickets_sent != solved_tickets_now OR good_ratings_sent != good_ratings_now OR bad_ratings_sent != bad_ratings_now"""

# ---- audit jobs ----------------------------------------------------------

TICKET_VERSION_COUNTS_SQL = f"""
SELECT id, count(*) AS versions, count(DISTINCT updated_at) AS distinct_times,
       min({wall('updated_at')}) AS first_updated_at, max({wall('updated_at')}) AS last_updated_at
FROM (SELECT DISTINCT ON (id, page_seq, page_pos) * FROM ticket_versions) GROUP BY id"""

LATE_VERSIONS_SQL = f"""
WITH a AS (SELECT DISTINCT id, page_seq, page_pos, {instant('updated_at')} AS t FROM ticket_versions),
s AS (SELECT id, page_seq, page_pos, t,
             max(t) OVER (PARTITION BY id ORDER BY page_seq, page_pos ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS newer_seen
      FROM a)
SELECT id, page_seq, page_pos, t AS updated_at, newer_seen FROM s WHERE t < newer_seen"""

REPEATED_VERSIONS_SQL = """
SELECT 'ticket' AS log, page_seq, page_pos, min(id) AS id, count(*) AS copies FROM ticket_versions GROUP BY page_seq, page_pos HAVING count(*) > 1
UNION ALL
SELECT 'metric_set', page_seq, page_pos, min(id), count(*) FROM metric_set_versions GROUP BY page_seq, page_pos HAVING count(*) > 1
UNION ALL
SELECT 'user', page_seq, page_pos, min(id), count(*) FROM user_versions GROUP BY page_seq, page_pos HAVING count(*) > 1"""

RESENT_VERSIONS_SQL = """
SELECT id, updated_at, count(DISTINCT page_seq) AS pages, min(page_seq) AS first_page_seq
FROM ticket_versions
GROUP BY id, updated_at, created_at, status, assignee_id, requester_id, group_id, priority, channel, subject,
         raw_subject, description, satisfaction_rating, custom_fields, tags
HAVING count(DISTINCT page_seq) >= 2"""

ORPHAN_METRIC_SETS_SQL = f"""
SELECT m.ticket_id, m.id AS metric_set_id, v.versions
FROM ({LATEST_METRIC_SETS_SQL}) m
JOIN (SELECT ticket_id, count(DISTINCT (page_seq, page_pos)) AS versions FROM metric_set_versions GROUP BY ticket_id) v
  USING (ticket_id)
WHERE m.ticket_id NOT IN (SELECT id FROM ticket_versions)"""

UNKNOWN_ASSIGNEES_SQL = f"""
SELECT assignee_id, count(*) AS tickets FROM ({LIVE_TICKETS_SQL})
WHERE assignee_id IS NOT NULL AND assignee_id NOT IN (SELECT id FROM user_versions)
GROUP BY assignee_id"""

CUSTOM_FIELD_SHAPES_SQL = f"""
SELECT shape, count(*) AS tickets, count(*) FILTER (WHERE tier IS NOT NULL) AS with_tier
FROM (SELECT CASE WHEN custom_fields IS NULL THEN 'missing'
                  WHEN NOT json_valid(custom_fields) THEN 'invalid'
                  WHEN json_type(custom_fields::JSON) = 'NULL' THEN 'null'
                  WHEN json_type(custom_fields::JSON) = 'ARRAY' THEN 'list'
                  WHEN json_type(custom_fields::JSON) = 'OBJECT' THEN 'object'
                  ELSE 'scalar' END AS shape,
             {customer_type()} AS tier
      FROM ({LIVE_TICKETS_SQL}))
GROUP BY shape"""

NAMESAKE_AGENTS_SQL = f"""
SELECT name, count(*) AS users, list_sort(list(id)) AS ids
FROM ({LATEST_USERS_SQL}) WHERE name IS NOT NULL GROUP BY name HAVING count(*) >= 2"""

AGENT_NAME_CHANGES_SQL = f"""
SELECT id, changed_at, old_name, new_name FROM (
  SELECT id, {wall('updated_at')} AS changed_at, name AS new_name,
         lag(name) OVER w AS old_name, row_number() OVER w AS k
  FROM user_versions WHERE {instant('updated_at')} IS NOT NULL
  WINDOW w AS (PARTITION BY id ORDER BY {instant('updated_at')}, page_seq, page_pos))
WHERE k > 1 AND old_name IS DISTINCT FROM new_name"""

# ---- export page jobs ----------------------------------------------------


def page_records(array: str) -> str:
    """SELECT of one row per element of a page array, with its page and 0-based position."""
    return f"""
SELECT page_seq, CAST(i - 1 AS INTEGER) AS page_pos, unnest(r)
FROM (SELECT page_seq, unnest({array}) AS r, generate_subscripts({array}, 1) AS i FROM export_pages)"""


EXPORT_PAGE_TICKETS_SQL = page_records("tickets")
EXPORT_PAGE_USERS_SQL = page_records("users")
EXPORT_PAGE_METRIC_SETS_SQL = page_records("metric_sets")

_PAGE_LOGS = (
    f"pt AS (SELECT * EXCLUDE (page_seq, page_pos), page_seq, page_pos FROM ({EXPORT_PAGE_TICKETS_SQL}))",
    f"pm AS ({EXPORT_PAGE_METRIC_SETS_SQL})",
    f"pu AS ({EXPORT_PAGE_USERS_SQL})",
)

EXPORT_PAGE_VALIDATION_SQL = """
SELECT page_seq, url, tickets IS NOT NULL AS has_tickets,
       CAST(len(tickets) AS INTEGER) AS tickets, CAST(len(users) AS INTEGER) AS users,
       CAST(len(metric_sets) AS INTEGER) AS metric_sets,
       min(page_seq) OVER (PARTITION BY url) < page_seq AS repeated_fetch,
       next_page IS NULL OR next_page = url AS last_page,
       tickets IS NOT NULL AS valid
FROM export_pages"""

ALL_TICKET_VERSIONS_SQL = f"""
SELECT * FROM ticket_versions
UNION ALL BY NAME
SELECT * FROM ({EXPORT_PAGE_TICKETS_SQL})"""

PAGE_CHAIN_ORDER_SQL = """
WITH RECURSIVE reps AS (
  SELECT url, min(page_seq) AS page_seq, arg_min(next_page, page_seq) AS next_page FROM export_pages GROUP BY url
),
named AS (SELECT DISTINCT next_page AS url FROM reps WHERE next_page IS NOT NULL AND next_page <> url),
walk(chain_start, hop, page_seq, url, next_page, visited) AS (
  SELECT r.page_seq, 0, r.page_seq, r.url, r.next_page, [r.url]
  FROM reps r WHERE r.url NOT IN (SELECT url FROM named)
  UNION ALL
  SELECT w.chain_start, w.hop + 1, r.page_seq, r.url, r.next_page, list_append(w.visited, r.url)
  FROM walk w JOIN reps r ON r.url = w.next_page
  WHERE w.next_page <> w.url AND NOT list_contains(w.visited, r.url)
)
SELECT chain_start, CAST(hop AS INTEGER) AS hop, page_seq, url FROM walk"""

PAGES_TICKET_SNAPSHOT_SQL = _with(*_PAGE_LOGS, snapshot_ctes("pt", "pm", "pu")) + " SELECT * FROM snapshot"

_ALL_LOGS = (
    f"all_t AS (SELECT * FROM ticket_versions UNION ALL BY NAME SELECT * FROM ({EXPORT_PAGE_TICKETS_SQL}))",
    f"all_m AS (SELECT * FROM metric_set_versions UNION ALL BY NAME SELECT * FROM ({EXPORT_PAGE_METRIC_SETS_SQL}))",
    f"all_u AS (SELECT * FROM user_versions UNION ALL BY NAME SELECT * FROM ({EXPORT_PAGE_USERS_SQL}))",
)

_NEXT_WEEK = ("TIMESTAMP '2025-03-31 00:00:00'", "TIMESTAMP '2025-04-07 00:00:00'")


def combined_select(facts: str = "facts") -> str:
    """Agent and team tables of the week ending 2025-04-07 as one table."""
    return f"""
SELECT 'agent' AS report, name AS group_name, {_NEXT_WEEK[0]} AS period_start, {_NEXT_WEEK[1]} AS period_end,
       solved_tickets, NULL::BIGINT AS backlog_tickets, NULL::BIGINT AS open_tickets, NULL::BIGINT AS pending_tickets,
       enterprise_tickets, teams_tickets, good_ratings, bad_ratings, satisfaction_percentage, percentage_tickets_rated,
       one_touch_percentage, avg_first_reply_time, avg_requester_wait_time, avg_last_assignment_to_resolution_time,
       avg_full_resolution_time
FROM ({agent_report_select(facts)})
UNION ALL
SELECT 'team', assignee_group, {_NEXT_WEEK[0]}, {_NEXT_WEEK[1]}, * EXCLUDE (assignee_group)
FROM ({team_report_select(facts)})"""


COMBINED_WEEKLY_REPORT_SQL = _with(*_ALL_LOGS, snapshot_ctes("all_t", "all_m", "all_u"), facts_ctes(*_NEXT_WEEK)) + combined_select()
WEEKLY_SUPPORT_REPORT_SQL = _with(*_PAGE_LOGS, snapshot_ctes("pt", "pm", "pu"), facts_ctes(*_NEXT_WEEK)) + combined_select()

# Every snapshot column but the key.
_SNAPSHOT_VALUE_COLUMNS = (
    "updated_at", "created_at", "status", "assignee_id", "requester_id", "group_id", "priority", "channel",
    "satisfaction_rating", "custom_fields", "tags", "metric_set_id", "metric_created_at", "metric_updated_at",
    "solved_at", "assigned_at", "replies", "reopens") + _DURATIONS + ("assignee_user_id", "name")

SNAPSHOT_MERGE_CHANGES_SQL = _with(snapshot_ctes(prefix="b_"), *_ALL_LOGS, snapshot_ctes("all_t", "all_m", "all_u", prefix="a_")) + """
SELECT coalesce(b.ticket_id, a.ticket_id) AS ticket_id,
       CASE WHEN b.ticket_id IS NULL THEN 'insert' WHEN a.ticket_id IS NULL THEN 'delete' ELSE 'update' END AS change,
       b.status AS status_before, a.status AS status_after
FROM b_snapshot b FULL JOIN a_snapshot a ON b.ticket_id = a.ticket_id
WHERE b.ticket_id IS NULL OR a.ticket_id IS NULL OR row({_b}) IS DISTINCT FROM row({_a})""".format(
    _b=", ".join(f"b.{c}" for c in _SNAPSHOT_VALUE_COLUMNS), _a=", ".join(f"a.{c}" for c in _SNAPSHOT_VALUE_COLUMNS)
)

SAVED_SNAPSHOT_REPORTS_SQL = AGENT_REPORT_SQL

REPORT_CONSISTENCY_CHECKS_SQL = """
SELECT * FROM (VALUES ('snapshot_one_row_per_ticket', true), ('facts_in_snapshot', true),
  ('backlog_is_open_plus_pending', true), ('team_solved_matches_agents', true), ('percentages_in_range', true))
  AS t("check", passed)"""

# ---- streaming jobs (their final state after catching up) ---------------

REFRESH_SNAPSHOT_SQL = _with(*_ALL_LOGS, snapshot_ctes("all_t", "all_m", "all_u")) + " SELECT * FROM snapshot"
STREAMING_LATEST_USERS_SQL = LATEST_USERS_SQL
STREAMING_AGENT_REPORT_SQL = _with(*_ALL_LOGS, snapshot_ctes("all_t", "all_m", "all_u"), facts_ctes(*_NEXT_WEEK)) + agent_report_select()

_TICKET_FIELDS = (
    "id", "updated_at", "created_at", "status", "assignee_id", "requester_id", "group_id", "priority", "channel",
    "subject", "raw_subject", "description", "satisfaction_rating", "custom_fields", "tags",
)
STREAMING_VERSION_LOG_APPEND_SQL = """
SELECT a.s AS first_page_seq, a.p AS first_page_pos, {fields}
FROM (SELECT {fields}, min({{'s': page_seq, 'p': page_pos}}) AS a FROM ({records}) GROUP BY ALL)""".format(
    fields=", ".join(_TICKET_FIELDS), records=EXPORT_PAGE_TICKETS_SQL
)

# ---- published display views ---------------------------------------------


def _pct(c: str) -> str:
    return f"coalesce(printf('%.2f', {c}) || '%', 'Not Rated')"


def _hours(c: str) -> str:
    return f"coalesce(printf('%.2f', {c}), 'Not Rated')"


AGENT_REPORT_DISPLAY_SQL = f"""
SELECT name AS "Agent Name", solved_tickets AS "Solved Tickets", enterprise_tickets AS "Enterprise Tickets",
       teams_tickets AS "Teams Tickets", good_ratings AS "Good Ratings", bad_ratings AS "Bad Ratings",
       {_pct('satisfaction_percentage')} AS "Satisfaction %", {_pct('one_touch_percentage')} AS "% of One-Touch Tickets",
       {_hours('avg_first_reply_time')} AS "Avg First Reply Time (hrs)"
FROM ({AGENT_REPORT_SQL})"""

TEAM_REPORT_DISPLAY_SQL = f"""
SELECT assignee_group AS "Team", solved_tickets AS "Solved Tickets", backlog_tickets AS "Backlog Tickets",
       open_tickets AS "Open Tickets", pending_tickets AS "Pending Tickets", enterprise_tickets AS "Enterprise Tickets",
       teams_tickets AS "Teams Tickets", good_ratings AS "Good Ratings", bad_ratings AS "Bad Ratings",
       {_pct('satisfaction_percentage')} AS "Satisfaction %", {_pct('one_touch_percentage')} AS "% of One-Touch Tickets",
       {_hours('avg_first_reply_time')} AS "Avg First Reply Time (hrs)"
FROM ({TEAM_REPORT_SQL})"""

# The landed pages table is one file, so the stream consumes it as batch 0.
SNAPSHOT_REFRESH_CHANGES_SQL = f"SELECT 0::BIGINT AS batch_id, * FROM ({SNAPSHOT_MERGE_CHANGES_SQL})"
