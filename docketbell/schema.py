"""Schemas and constraints for the court's tables, shared by reading, loading and validation."""

from collections.abc import Mapping
from dataclasses import dataclass, field


@dataclass(frozen=True)
class TableSpec:
    """A table's columns and SQL types, and the constraints a row must satisfy to be stored.

    `notes` are additional audit columns, present only on revised rows, that record how the row was produced.
    """

    name: str
    columns: Mapping[str, str]
    primary_key: tuple[str, ...] = ()
    optional: tuple[str, ...] = ()
    defaults: Mapping[str, str] = field(default_factory=dict)
    unique: tuple[str, ...] = ()
    parents: Mapping[str, str] = field(default_factory=dict)
    notes: Mapping[str, str] = field(default_factory=dict)

    @property
    def ddl(self) -> str:
        return ", ".join(
            f"{column} {sql_type}" for column, sql_type in self.columns.items()
        )

    @property
    def key(self) -> str | None:
        """The primary key column, auto-generated on load when omitted; None if the key is composite or undefined."""
        return self.primary_key[0] if len(self.primary_key) == 1 else None

    @property
    def required(self) -> list[str]:
        return [column for column in self.columns if column not in self.optional]


LOOKUPS = TableSpec(
    "lookups",
    {"lookup_type": "string", "lookup_code": "string", "description": "string"},
    primary_key=("lookup_type", "lookup_code"),
)
HEARING_TYPES = TableSpec(
    "hearing_types",
    {"hearing_type_id": "bigint", "type_code": "string", "hearing_type": "string"},
    primary_key=("hearing_type_id",),
    unique=("type_code",),
)
PARTIES = TableSpec(
    "parties",
    {"party_id": "bigint", "first_name": "string", "last_name": "string"},
    primary_key=("party_id",),
)
SESSIONS = TableSpec(
    "sessions",
    {"session_id": "bigint", "room_code": "string", "judge_name": "string"},
    primary_key=("session_id",),
    optional=("judge_name",),
)
CASES = TableSpec(
    "cases",
    {
        "case_id": "bigint",
        "case_number": "string",
        "first_defendant_id": "bigint",
        "case_type": "string",
        "filed_date": "date",
    },
    primary_key=("case_id",),
    optional=("filed_date",),
    defaults={"case_type": "CRIMINAL"},
    unique=("case_number",),
    parents={"first_defendant_id": "parties"},
)
CASE_PARTIES = TableSpec(
    "case_parties",
    {
        "case_party_id": "bigint",
        "case_id": "bigint",
        "party_id": "bigint",
        "connection_type": "string",
    },
    primary_key=("case_party_id",),
    defaults={"connection_type": "DEFENDANT"},
    unique=("case_id", "party_id"),
    parents={"case_id": "cases", "party_id": "parties"},
)
PHONES = TableSpec(
    "phones",
    {
        "phone_id": "bigint",
        "party_id": "bigint",
        "phone_type": "string",
        "phone_number": "string",
    },
    primary_key=("phone_id",),
    parents={"party_id": "parties"},
    notes={"outcome": "string"},
)
HEARINGS = TableSpec(
    "hearings",
    {
        "hearing_id": "bigint",
        "case_id": "bigint",
        "session_id": "bigint",
        "hearing_type_id": "bigint",
        "start_at": "timestamp_ntz",
    },
    primary_key=("hearing_id",),
    parents={
        "case_id": "cases",
        "session_id": "sessions",
        "hearing_type_id": "hearing_types",
    },
    notes={"last_change_id": "bigint"},
)

HEARING_VALUES = [column for column in HEARINGS.columns if column != HEARINGS.key]

# Load order: reference data, then parent tables, then child tables. Tables in the same tier are independent.
LOAD_TIERS = (
    (LOOKUPS, HEARING_TYPES),
    (PARTIES, SESSIONS),
    (CASES, PHONES),
    (CASE_PARTIES, HEARINGS),
)
STORED = tuple(spec for tier in LOAD_TIERS for spec in tier)
LOADABLE = tuple(spec for tier in LOAD_TIERS[1:] for spec in tier)

HEARING_SERIES = TableSpec(
    "hearing_series",
    {
        "series_id": "bigint",
        "case_id": "bigint",
        "session_id": "bigint",
        "hearing_type_id": "bigint",
        "first_date": "date",
        "last_date": "date",
        "step_days": "int",
        "start_minutes": "int",
    },
)
LOAD_ROWS = TableSpec(
    "load_rows",
    {
        "row_id": "bigint",
        "batch_id": "bigint",
        "received_at": "timestamp_ltz",
        "target_table": "string",
        "omitted_columns": "array<string>",
        **{
            column: sql_type
            for spec in LOADABLE
            for column, sql_type in spec.columns.items()
        },
    },
)
HEARING_CHANGES = TableSpec(
    "hearing_changes",
    {
        "change_id": "bigint",
        "hearing_id": "bigint",
        "change_kind": "string",
        "changed_at": "timestamp_ltz",
        "received_at": "timestamp_ltz",
        **{column: HEARINGS.columns[column] for column in HEARING_VALUES},
    },
)
MESSAGE_EVENTS = TableSpec(
    "message_events",
    {
        "event_id": "bigint",
        "message_id": "bigint",
        "event_kind": "string",
        "e164": "string",
        "occurred_at": "timestamp_ltz",
        "received_at": "timestamp_ltz",
        "hearing_id": "bigint",
        "phone_id": "bigint",
        "error_code": "string",
        "reply_text": "string",
        "intent": "string",
    },
)

FEEDS = (HEARING_SERIES, LOAD_ROWS, HEARING_CHANGES, MESSAGE_EVENTS)
TABLES = {spec.name: spec for spec in STORED + FEEDS}
