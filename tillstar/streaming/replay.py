"""Repair dead-letter messages and replay them into the event table.

Repairs only fix errors where the intended value is unambiguous. A missing id, quantity or price is never
imputed, and an unparseable timestamp is set to null, which the event schema allows.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    decode,
    encode,
    expr,
    regexp_replace,
    translate,
    try_validate_utf8,
    when,
)

from tillstar.functions.json_values import INSTANT_FORM
from tillstar.operators.joins import skew_join, join_null_safe
from tillstar.schemas import POS_EVENT, POS_MESSAGE
from tillstar.session import reliable_checkpoint
from tillstar.sources.merge import insert_if_absent
from tillstar.sources.table import Table
from tillstar.streaming.ingest import EVENT_KEY, deduplicate_per_minute
from tillstar.streaming.messages import parse_pos_events, route_dead_letters

NUMBER_WORDS = (
    "zero",
    "one",
    "two",
    "three",
    "four",
    "five",
    "six",
    "seven",
    "eight",
    "nine",
    "ten",
)


def _build_regex_replacer(*rules: tuple[str, str]) -> Callable[[Column], Column]:
    def apply_rules(text: Column) -> Column:
        for pattern, replacement in rules:
            text = regexp_replace(text, pattern, replacement)
        return text

    return apply_rules


def _replace_single_quotes(text: Column) -> Column:
    return when(text.contains('"'), text).otherwise(translate(text, "'", '"'))


# Repairs are applied in order, and several may apply to the same message.
REPAIRS = {
    "single_quotes": _replace_single_quotes,
    "array_wrapper": _build_regex_replacer((r"(?s)\A\s*\[\s*(\{.*\})\s*\]\s*\z", "$1")),
    "sent_twice": _build_regex_replacer((r"(?s)\A(\{.*\})\s*\1\s*\z", "$1")),
    "trailing_text": _build_regex_replacer((r'\}\s*+[^{}"\s][^{}"]*+\z', "}")),
    # Truncated JSON: keep the complete fields before the last comma; the final field may have lost digits.
    "cut_off": _build_regex_replacer(
        (r'(?s)\A(?!.*\}\s*\z)(\{.*),\s*+(?:"[^,]*+)?\z', "$1}")
    ),
    "key_case": _build_regex_replacer(
        *[(rf'(?i)"{key}"(?=\s*:)', f'"{key}"') for key in POS_EVENT]
    ),
    "decimal_comma": _build_regex_replacer(
        (r'("price"\s*:\s*"-?\d+),(\d\d?")', "$1.$2")
    ),
    "quantity_text": _build_regex_replacer(
        (r'("qty"\s*:\s*)"(-?\d+\.\d+)"', "$1$2"),
        *[
            (rf'("qty"\s*:\s*)"(?i:{word})"', f'$1"{number}"')
            for number, word in enumerate(NUMBER_WORDS)
        ],
    ),
    "unknown_time": _build_regex_replacer(
        (rf'("event_ts"\s*:\s*)"(?!{INSTANT_FORM}")[^"]*+"', "$1null"),
        (r'(?s)\A(?!.*"event_ts"\s*:)\{(?=\s*")', '{"event_ts": null, '),
    ),
}


def repair_messages(dead_letters_df: DataFrame) -> DataFrame:
    """Deduplicate, repair and reparse dead letters; `repairs` lists the fixes applied, or is null if still invalid."""
    utf8_text = try_validate_utf8(col("payload").cast("string"))
    messages_df = (
        dead_letters_df.select(*POS_MESSAGE)
        .distinct()
        .select(
            "message_id",
            "publish_ts",
            coalesce(utf8_text, decode("payload", "ISO-8859-1")).alias("text"),
            when(utf8_text.isNull(), "latin_1").alias("latin_1"),
        )
    )
    for name, repair in REPAIRS.items():
        messages_df = messages_df.withColumn("repaired", repair(col("text")))
        messages_df = messages_df.withColumns(
            {name: when(expr("repaired != text"), name), "text": col("repaired")}
        )
        messages_df = messages_df.drop("repaired")
    repaired_df = messages_df.select(
        "message_id",
        "publish_ts",
        concat_ws(",", "latin_1", *REPAIRS).alias("repairs"),
        encode("text", "UTF-8").alias("payload"),
    )
    return parse_pos_events(repaired_df).withColumn(
        "repairs", expr("if(is_valid, repairs, NULL)")
    )


def _read_stored_events(table: Table, candidates_df: DataFrame) -> DataFrame:
    """Return stored events whose `transaction_id` appears in `candidates_df`."""
    return skew_join(
        table.read(),
        candidates_df.select("transaction_id").distinct(),
        ["transaction_id"],
        "left_semi",
    )


def replay_dead_letters(dead_letters_df: DataFrame, events_table: Table) -> DataFrame:
    """Repair dead letters, insert new valid events into `events_table`, and return each dead letter's outcome.

    As in ingestion, events are deduplicated to one message per transaction per minute, and stored events
    are never updated or deleted. The `outcome` is 'replayed'; 'already_counted' if an identical event is
    stored from another message; 'superseded' if another line of the transaction is stored for the same
    minute; or 'unrepairable'. Replay is idempotent: a rerun inserts nothing and returns the same outcomes.
    """
    repaired_df = reliable_checkpoint(repair_messages(dead_letters_df))
    candidates_df, _ = route_dead_letters(repaired_df)
    existing_df = reliable_checkpoint(_read_stored_events(events_table, candidates_df))
    new_df = join_null_safe(
        deduplicate_per_minute(candidates_df),
        existing_df.select(*POS_EVENT),
        list(POS_EVENT),
        "left_anti",
    )
    stored_df = existing_df.unionByName(
        insert_if_absent(
            events_table, reliable_checkpoint(new_df), EVENT_KEY, "window_start"
        )
    )

    stored_ids_df = stored_df.selectExpr("message_id", "true AS landed").distinct()
    distinct_events_df = stored_df.selectExpr(*POS_EVENT, "true AS counted").distinct()
    outcome_expr = """CASE WHEN NOT is_valid THEN 'unrepairable' WHEN landed THEN 'replayed'
                      WHEN counted THEN 'already_counted' ELSE 'superseded' END"""
    flagged_df = join_null_safe(
        repaired_df.join(stored_ids_df, "message_id", "left"),
        distinct_events_df,
        list(POS_EVENT),
        "left",
    )
    return flagged_df.selectExpr(
        "message_id", "publish_ts", f"{outcome_expr} AS outcome", "repairs", *POS_EVENT
    )
