"""The message flow state machine and the streaming job that tracks each phone number's state."""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    array_repeat,
    coalesce,
    col,
    lit,
    max_by,
    struct,
    when,
)

from docketbell.functions.columns import first_match
from docketbell.jobs import job
from docketbell.operators.automaton import final_states
from docketbell.operators.joins import join_groups, union_by_name
from docketbell.plans.messaging.events import EVENT_ORDER, is_command, is_event_kind
from docketbell.sources.batches import KeyedTable
from docketbell.sources.database import Database
from docketbell.sources.storage import resolve_output_folder, stage
from docketbell.streaming.runner import run_deduplicated_stream


class FlowState(NamedTuple):
    """A state in the flow: the message to send on entry and the next state for each signal."""

    message: str | None
    branches: dict[str, str]


# Intent patterns for unlabelled replies, in order of precedence. STOP and START are commands only when sent alone.
KEYWORDS = {
    "opt_out": r"^\W*(please\W+)?(stop|unsubscribe)(\W+(all|please))?\W*$",
    "keep_texting": r"\b(keep|(do not|don't) stop) (texting|messaging|sending|reminding)\b",
    "may_opt_out": (
        r"\b(stop (texting|messaging|sending|(the|these|all|your) (texts|messages|reminders))|unsubscribe"
        r"|no more (texts|messages|reminders)|take me off|(do not|don't) (text|message))\b"
    ),
    "wrong_number": r"\b(wrong (number|person)|equivocado|not my case|nobody here|who is this)\b",
    "opt_in": r"^\W*(start|resume)\W*$|\b((start|resume) (the |my )?(texts|texting|reminders)|back on|texts again)\b",
    "reschedule": r"\b(reschedule|can ?not|can't|no puedo|no ride|(another|later) (day|date)|out of town)\b",
    "decline": r"^\W*no\W*$",
    "question": r"\b(what|where|when|which|how|do i|can i|is there|d[oó]nde|cu[aá]ndo)\b",
    "confirm": r"\b(yes|s[ií]|confirm(ed)?|got it|see you|will (be there|come)|can make it)\b|👍|^(y|ok(ay)?)\W*$",
}
SIGNALS = ("reminder", "start", *KEYWORDS, "unclear")

_OPEN_TRANSITIONS = {
    "reminder": "reminded",
    "start": "resubscribed",
    "opt_out": "opted_out",
    "keep_texting": "confirmed",
    "may_opt_out": "checking_opt_out",
    "wrong_number": "checking_number",
    "opt_in": "resubscribed",
    "reschedule": "offered_callback",
    "decline": "offered_callback",
    "question": "informed",
    "confirm": "confirmed",
    "unclear": "prompted",
}
_CHECKING_TRANSITIONS = _OPEN_TRANSITIONS | {"decline": "reminded"}
_UNKNOWN_NUMBER_TRANSITIONS = dict.fromkeys(SIGNALS, "stranger") | {
    name: _OPEN_TRANSITIONS[name] for name in ("reminder", "start", "opt_out")
}
# Only the START command ends an opt-out; new reminders and inferred intents do not.
_OPTED_OUT_TRANSITIONS = dict.fromkeys(SIGNALS, "silenced") | {"start": "resubscribed"}

FLOW = {
    "new": FlowState(None, _UNKNOWN_NUMBER_TRANSITIONS),
    "stranger": FlowState("no_hearing_on_file", _UNKNOWN_NUMBER_TRANSITIONS),
    "reminded": FlowState("ask_to_confirm", _OPEN_TRANSITIONS),
    "confirmed": FlowState("thank_for_confirming", _OPEN_TRANSITIONS),
    "informed": FlowState(
        "court_information", _OPEN_TRANSITIONS | {"question": "with_clerk"}
    ),
    "offered_callback": FlowState(
        "offer_clerk_callback",
        _CHECKING_TRANSITIONS | {"confirm": "with_clerk", "reschedule": "with_clerk"},
    ),
    "prompted": FlowState(
        "list_reply_options", _OPEN_TRANSITIONS | {"unclear": "with_clerk"}
    ),
    "with_clerk": FlowState(
        "clerk_will_call",
        _OPEN_TRANSITIONS
        | dict.fromkeys(("question", "reschedule", "unclear"), "with_clerk"),
    ),
    "checking_number": FlowState(
        "ask_if_wrong_number", _CHECKING_TRANSITIONS | {"confirm": "wrong_number"}
    ),
    "checking_opt_out": FlowState(
        "ask_if_stop_texts", _CHECKING_TRANSITIONS | {"confirm": "opted_out"}
    ),
    "wrong_number": FlowState("apologize_and_remove", _OPTED_OUT_TRANSITIONS),
    "opted_out": FlowState("confirm_opt_out", _OPTED_OUT_TRANSITIONS),
    "silenced": FlowState(None, _OPTED_OUT_TRANSITIONS),
    "resubscribed": FlowState("welcome_back", _OPEN_TRANSITIONS),
}

_SIGNAL_DDL = "e164 string, occurred_at timestamp_ltz, event_id bigint, hearing_id bigint, signal string"
_STATE_DDL = (
    "e164 string, flow_state string, next_message string, last_signal string, last_event_at timestamp_ltz, "
    "last_event_id bigint, hearing_id bigint, reply_count bigint"
)


def signal() -> Column:
    """Classify an event as a flow signal: reminders and commands first, then the clerk's label, then keywords."""
    explicit = first_match(
        {
            "reminder": is_event_kind("queued"),
            "opt_out": is_command("STOP"),
            "start": is_command("START"),
        }
    )
    labelled = when(col("intent").isin(*KEYWORDS), col("intent"))
    inferred = first_match(
        {
            name: col("reply_text").rlike(f"(?iU){pattern}")
            for name, pattern in KEYWORDS.items()
        }
    )
    return coalesce(explicit, labelled, inferred, lit("unclear"))


def compute_flow_states(signals: DataFrame, previous_states: DataFrame) -> DataFrame:
    """Apply each phone number's signals in event-time order and return its final state and next message.

    A number in `previous_states` resumes from its stored state, which is encoded as a single transition to that state
    from every state.
    """
    state_names = list(FLOW)
    transitions = {
        name: [state_names.index(state.branches[name]) for state in FLOW.values()]
        for name in SIGNALS
    }
    is_reminder = col("signal") == "reminder"
    new_steps = signals.withColumns(
        {
            "move": coalesce(
                *[
                    when(col("signal") == name, lit(targets))
                    for name, targets in transitions.items()
                ]
            ),
            "names_hearing": is_reminder,
            "reply_count": (~is_reminder).cast("bigint"),
        }
    )
    state_index = (array_position(lit(state_names), col("flow_state")) - 1).cast("int")
    initial_steps = previous_states.withColumns(
        {
            "move": array_repeat(state_index, len(state_names)),
            "names_hearing": lit(True),
        }
    )
    last_event_columns = {
        "last_signal": "signal",
        "last_event_at": "occurred_at",
        "last_event_id": "event_id",
    }
    steps = stage(
        new_steps.unionByName(
            initial_steps.withColumnsRenamed(last_event_columns).select(
                *new_steps.columns
            )
        )
    )

    sort_key = struct(*EVENT_ORDER)
    event_summary = steps.groupBy("e164").agg(
        *[
            max_by(column, sort_key).alias(name)
            for name, column in last_event_columns.items()
        ],
        max_by("hearing_id", when(col("names_hearing"), sort_key)).alias("hearing_id"),
        F.sum("reply_count").alias("reply_count"),
    )
    current_states = final_states(
        steps, ["e164"], EVENT_ORDER, col("move"), "state"
    ).select(
        "e164",
        lit(state_names)[col("state")].alias("flow_state"),
        lit([state.message for state in FLOW.values()])[col("state")].alias(
            "next_message"
        ),
    )
    return current_states.join(event_summary, "e164")


@job
def advance_message_flows(
    spark: SparkSession, data_dir: str, *, out_dir: str | None = None
) -> DataFrame:
    """Update each phone number's flow state as replies arrive and determine the next message to send.

    Each number resumes from its stored state. Its signal log is replayed only after a late event, which can change
    the meaning of subsequent replies. An ambiguous reply never opts a number out without confirmation.
    """
    folder = f"{resolve_output_folder(spark, out_dir)}/message_flows"
    signal_log = KeyedTable(
        spark, f"{folder}/signals", _SIGNAL_DDL, ["e164", "event_id"], found_by=["e164"]
    )
    state_table = KeyedTable(spark, f"{folder}/positions", _STATE_DDL, ["e164"])

    def process_batch(signals: DataFrame, batch_id: int) -> None:
        signal_log.upsert(signals, batch_id)
        first_events = signals.groupBy("e164").agg(
            F.min(struct(*EVENT_ORDER)).alias("first")
        )
        last_processed_event = struct(
            col("last_event_at").alias("occurred_at"),
            col("last_event_id").alias("event_id"),
        )
        previous_states = join_groups(
            state_table.read(before=batch_id, of=signals), first_events, ["e164"]
        )
        previous_states = stage(
            previous_states.withColumn("late", col("first") < last_processed_event)
        )
        replayed = signal_log.read(before=batch_id, of=previous_states.where("late"))
        state_table.upsert(
            compute_flow_states(
                union_by_name([signals, replayed]), previous_states.where(~col("late"))
            ),
            batch_id,
        )

    events = (
        Database(spark, data_dir)
        .stream("message_events")
        .where(is_event_kind("queued", "reply"))
    )
    run_deduplicated_stream(
        events.select("e164", *EVENT_ORDER, "hearing_id", signal().alias("signal")),
        folder,
        process_batch,
    )
    return state_table.read().drop("last_event_id")
