"""Declared schemas of the help-desk export records.

Declaring them avoids an inference pass over the data and gives empty inputs
a schema. Every field is nullable. Timestamps are kept as the text the export
sends (ISO-8601) and parsed where they are compared.
"""

from __future__ import annotations

from pyspark.sql import types as T

DURATION = T.StructType(
    [
        T.StructField("calendar", T.LongType()),
        T.StructField("business", T.LongType()),
    ]
)

SATISFACTION_RATING = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("score", T.StringType()),
        T.StructField("comment", T.StringType()),
    ]
)

TICKET = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("updated_at", T.StringType()),
        T.StructField("created_at", T.StringType()),
        T.StructField("status", T.StringType()),
        T.StructField("assignee_id", T.LongType()),
        T.StructField("requester_id", T.LongType()),
        T.StructField("group_id", T.LongType()),
        T.StructField("priority", T.StringType()),
        T.StructField("channel", T.StringType()),
        T.StructField("subject", T.StringType()),
        T.StructField("raw_subject", T.StringType()),
        T.StructField("description", T.StringType()),
        T.StructField("satisfaction_rating", SATISFACTION_RATING),
        T.StructField("custom_fields", T.StringType()),
        T.StructField("tags", T.ArrayType(T.StringType())),
    ]
)

#: Ticket fields that snapshots and reports never use.
FREE_TEXT = ("subject", "raw_subject", "description")

USER = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("updated_at", T.StringType()),
        T.StructField("name", T.StringType()),
        T.StructField("email", T.StringType()),
        T.StructField("role", T.StringType()),
        T.StructField("active", T.BooleanType()),
        T.StructField("time_zone", T.StringType()),
    ]
)

DURATION_FIELDS = (
    "reply_time_in_minutes",
    "first_resolution_time_in_minutes",
    "full_resolution_time_in_minutes",
    "agent_wait_time_in_minutes",
    "requester_wait_time_in_minutes",
    "on_hold_time_in_minutes",
)

METRIC_SET = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("ticket_id", T.LongType()),
        T.StructField("created_at", T.StringType()),
        T.StructField("updated_at", T.StringType()),
        T.StructField("solved_at", T.StringType()),
        T.StructField("assigned_at", T.StringType()),
        T.StructField("replies", T.LongType()),
        T.StructField("reopens", T.LongType()),
    ]
    + [T.StructField(name, DURATION) for name in DURATION_FIELDS]
)

ARRIVAL_FIELDS = [
    T.StructField("page_seq", T.LongType()),
    T.StructField("page_pos", T.IntegerType()),
]


def with_arrival(record: T.StructType) -> T.StructType:
    """Schema of a version log: the record's key, then its arrival, then the rest."""
    fields = list(record.fields)
    return T.StructType(fields[:1] + ARRIVAL_FIELDS + fields[1:])


TICKET_LOG = with_arrival(TICKET)
USER_LOG = with_arrival(USER)
METRIC_SET_LOG = with_arrival(METRIC_SET)

# One landed page of the incremental export.
EXPORT_PAGE = T.StructType(
    [
        T.StructField("page_seq", T.LongType()),
        T.StructField("fetched_at", T.TimestampNTZType()),
        T.StructField("url", T.StringType()),
        T.StructField("next_page", T.StringType()),
        T.StructField("end_of_stream", T.BooleanType()),
        T.StructField("tickets", T.ArrayType(TICKET)),
        T.StructField("users", T.ArrayType(USER)),
        T.StructField("metric_sets", T.ArrayType(METRIC_SET)),
    ]
)

# The same without free text, so that scans leave it out.
SLIM_EXPORT_PAGE = T.StructType(
    [
        T.StructField("tickets", T.ArrayType(T.StructType([t for t in TICKET.fields if t.name not in FREE_TEXT])))
        if f.name == "tickets"
        else f
        for f in EXPORT_PAGE.fields
    ]
)

REPORT_PERIOD = T.StructType(
    [
        T.StructField("period_id", T.LongType()),
        T.StructField("as_of", T.TimestampNTZType()),
        T.StructField("window", T.StringType()),
    ]
)
