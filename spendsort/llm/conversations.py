"""Validate conversations and repair them to the structure that chat training expects.

Each conversation is aggregated into one row in a single shuffle, and the parser receives only one
character per turn. Long conversations are split into *parts* that are parsed in parallel. The few costs
computed per part are then combined to determine each part's starting stage, so the repair is the same
as if the conversation had not been split.
"""

from collections.abc import Iterable, Iterator
from hashlib import sha256
from itertools import groupby

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema

from spendsort.llm.repair_grammar import (
    OTHER_ROLE,
    START,
    UNUSABLE,
    RepairParser,
    apply_repair,
)
from spendsort.operators.lookup import lookup, materialize_and_measure
from spendsort.operators.ordering import number_rows
from spendsort.session import materialize

TURNS_PER_PART = 256
COUNT_COLUMNS = ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")

_SPACES = " \t\n\v\f\r"
_SENTENCE_ENDS = (".", "!", "?")
_VALID_ROLE_TRANSITIONS = ("su", "ua", "au")
_TURN_FIELDS = ("turn", "role", "text")
_REPAIR_SCHEMA = (
    "struct<cost: long, audit: string, turns: array<struct<source: int, role: string>>>"
)
_ARROW_TURNS = pa.list_(pa.struct({"source": pa.int32(), "role": pa.string()}))
_ARROW_REPAIR = pa.struct(
    {"cost": pa.int64(), "audit": pa.string(), "turns": _ARROW_TURNS}
)


def repair_conversations(
    turns: DataFrame, turns_per_part: int = TURNS_PER_PART
) -> DataFrame:
    """Repair conversations given as rows of ``conv_id``, ``turn``, ``role`` and ``text``; other columns are ignored.

    Returns one row per conversation (``is_whole``), or one row per sequentially numbered ``part`` for
    conversations with more than ``turns_per_part`` rows. Each row holds the repaired ``turns``, the edit
    ``cost`` and an ``audit`` string with one initial per operation: Keep, Rerole, Delete or Insert. Ties on
    cost go to the first audit string in ASCII order. It also counts missing turn numbers (``gaps``),
    ``illegal`` role transitions (compared by role initial), and the first fault of each input row:
    ``blank``, ``duplicate`` (same role and text as an earlier row) or ``truncated``.

    Rows are ordered by turn (nulls first), then by role and text. A null role or text is treated as a single
    space, so empty and null texts are blank. Repeated rows count as duplicates. Texts are never shortened.
    Rows with a null id form one conversation, and empty input produces no rows.
    """
    rows = turns.select(
        F.struct("conv_id").alias("conversation"),
        F.col("turn").cast("long"),
        *(F.coalesce(name, F.lit(" ")).alias(name) for name in ("role", "text")),
    )
    long_convs = materialize_and_measure(
        rows.groupBy("conversation").count().where(F.col("count") > turns_per_part)
    )
    if not long_convs.n_rows:
        return _repair_parts(_assemble_conversations(rows))
    short_rows, long_rows = (
        lookup(rows, long_convs, ["conversation"], how, long_convs.rows)
        for how in ("anti", "semi")
    )
    return _repair_parts(_assemble_conversations(short_rows)).union(
        _repair_parts(_parts(long_rows, turns_per_part))
    )


def repaired_turns(repairs: DataFrame) -> DataFrame:
    """Explode repairs to one row per turn, indexed by ``part`` and ``place``. Inserted turns have a null ``turn``."""
    exploded = repairs.select(
        "conv_id", "part", F.posexplode("turns").alias("place", "repaired")
    )
    return exploded.select("conv_id", "part", "place", "repaired.*")


def repair_report(repairs: DataFrame) -> DataFrame:
    """Return each conversation's counts, ``audit`` string and the hash of its repaired ``role:text`` lines.

    Long conversations are hashed incrementally, one part at a time, so they are never fully held in memory.
    """
    lines = F.transform(
        "turns", lambda turn: F.concat(turn["role"], F.lit(":"), turn["text"])
    )
    parts = repairs.withColumn("lines", F.array_join(lines, "\n")).drop("turns")
    unsplit = parts.where("is_whole").select(
        "conv_id",
        *COUNT_COLUMNS,
        "audit",
        F.sha2("lines", 256).alias("repaired_sha256"),
    )
    schema = unsplit.schema.toNullable()

    def aggregate_parts(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (
            batch.slice(i, 1).to_pylist()[0]
            for batch in batches
            for i in range(len(batch))
        )
        for conv_id, conv_parts in groupby(rows, lambda row: row["conv_id"]):
            yield pa.RecordBatch.from_pylist(
                [{"conv_id": conv_id, **_totals(conv_parts)}], to_arrow_schema(schema)
            )

    sorted_parts = (
        parts.where("NOT is_whole")
        .repartition("conv_id")
        .sortWithinPartitions("conv_id", "part")
    )
    return unsplit.union(sorted_parts.mapInArrow(aggregate_parts, schema))


def _assemble_conversations(rows: DataFrame) -> DataFrame:
    grouped = rows.groupBy("conversation").agg(
        F.sort_array(F.collect_list(F.struct(*_TURN_FIELDS))).alias("turns")
    )
    with_messages = grouped.withColumn(
        "messages", F.arrays_zip("turns.role", "turns.text")
    )
    part_columns = {
        "repeats": F.transform(
            "messages",
            lambda message, index: F.array_position("messages", message) <= index,
        ),
        "before": F.lit(None).cast("struct<turn: long, role: string>"),
        "part": F.lit(0).cast("long"),
        "stages": F.array(F.lit(START), F.lit(None)),
        "is_whole": F.lit(True),
    }
    return _add_diagnostics(with_messages.withColumns(part_columns))


def _parts(rows: DataFrame, turns_per_part: int) -> DataFrame:
    """Split conversations into parts, each with its preceding turn (``before``) and its start and end ``stages``."""
    # A unique tiebreaker lets the sort split any number of duplicate rows across partitions.
    with_serial = materialize(
        rows.withColumn("serial", F.monotonically_increasing_id())
    )
    numbered = number_rows(
        with_serial, ["conversation", *_TURN_FIELDS, "serial"], "row_no", start=0
    ).rows
    first_rows = numbered.groupBy("conversation", "role", F.sha2("text", 256)).agg(
        F.min("row_no").alias("first_row")
    )
    flagged = numbered.join(
        first_rows.select("first_row"), F.col("row_no") == F.col("first_row"), "left"
    )

    def assign_part(row_no: Column) -> Column:
        return F.floor(row_no / turns_per_part).alias("part")

    entry = F.struct(
        "row_no",
        F.struct(*_TURN_FIELDS).alias("turn"),
        F.isnull("first_row").alias("repeats"),
    )
    entries = F.sort_array(F.collect_list(entry))
    grouped = flagged.groupBy("conversation", assign_part(F.col("row_no"))).agg(
        entries["turn"].alias("turns"), entries["repeats"].alias("repeats")
    )
    next_row_no = F.col("row_no") + 1
    last_rows = numbered.where(next_row_no % turns_per_part == 0)
    prev_turns = last_rows.select(
        "conversation",
        assign_part(next_row_no),
        F.struct("turn", "role").alias("before"),
    )
    parts = materialize(
        _add_diagnostics(grouped.join(prev_turns, ["conversation", "part"], "left"))
    )

    udf_type = "array<array<long>>"
    options = F.struct(
        "part", F.arrow_udf(_compute_repair_options, udf_type)("kinds").alias("options")
    ).alias("offer")
    sorted_options = F.sort_array(F.collect_list("offer")).alias("offers")
    options_by_conv = (
        parts.select("conversation", options)
        .groupBy("conversation")
        .agg(sorted_options)
    )
    selected_stages = F.arrays_zip(
        "offers.part", F.arrow_udf(_choose_repair_options, udf_type)("offers.options")
    )
    stages = options_by_conv.select(
        "conversation", F.inline_outer(selected_stages).alias("part", "stages")
    )
    return parts.join(stages, ["conversation", "part"]).withColumn(
        "is_whole", F.lit(False)
    )


def _add_diagnostics(parts: DataFrame) -> DataFrame:
    """Add the per-turn ``faults`` and the ``kinds`` string used as parser input."""

    def detect_fault(last_char: Column, is_dup: Column) -> Column:
        return (
            F.when(last_char == "", "blank")
            .when(is_dup, "duplicate")
            .when(~last_char.isin(*_SENTENCE_ENDS), "truncated")
        )

    def encode_kind(role: Column, fault: Column) -> Column:
        initial = F.when(role.substr(1, 1).isin(*"sua"), role.substr(1, 1)).otherwise(
            OTHER_ROLE
        )
        return (
            F.when(fault.isNull(), initial)
            .when(fault == "truncated", F.upper(initial))
            .otherwise(UNUSABLE)
        )

    last_chars = F.transform(
        "turns", lambda turn: F.right(F.rtrim(turn["text"], F.lit(_SPACES)), F.lit(1))
    )
    with_faults = parts.withColumn(
        "faults", F.zip_with(last_chars, "repeats", detect_fault)
    )
    return with_faults.withColumn(
        "kinds", F.array_join(F.zip_with("turns.role", "faults", encode_kind), "")
    )


def _repair_parts(parts: DataFrame) -> DataFrame:
    def get_prev(index: Column, field: str) -> Column:
        return F.when(index > 0, F.get("turns", index - 1)[field]).otherwise(
            F.col("before")[field]
        )

    def count_missing_turns(turn: Column, index: Column) -> Column:
        return F.greatest(
            F.try_subtract(turn["turn"], get_prev(index, "turn")) - 1, F.lit(0)
        )

    def is_illegal_transition(turn: Column, index: Column) -> Column:
        return ~F.concat(
            get_prev(index, "role").substr(1, 1), turn["role"].substr(1, 1)
        ).isin(*_VALID_ROLE_TRANSITIONS)

    def count_faults(name: str) -> Column:
        return (
            F.size(F.filter("faults", lambda fault: fault == name))
            .cast("long")
            .alias(name)
        )

    def build_repaired_turn(edit: Column) -> Column:
        source = F.get("turns", edit["source"])
        values = (
            source["turn"],
            F.coalesce(edit["role"], source["role"]),
            F.coalesce(source["text"], F.lit("")),
        )
        return F.struct(
            *(
                value.alias(name)
                for name, value in zip(_TURN_FIELDS, values, strict=True)
            )
        )

    return parts.withColumn(
        "repair", F.arrow_udf(_repair_batches, _REPAIR_SCHEMA)("kinds", "stages")
    ).select(
        "conversation.conv_id",
        "part",
        "is_whole",
        F.aggregate(
            F.transform("turns", count_missing_turns), F.lit(0).cast("long"), F.try_add
        ).alias("gaps"),
        *map(count_faults, ("blank", "duplicate", "truncated")),
        F.size(F.filter("turns", is_illegal_transition)).cast("long").alias("illegal"),
        "repair.cost",
        "repair.audit",
        F.transform("repair.turns", build_repaired_turn).alias("turns"),
    )


def _repair_batches(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
    parser = RepairParser()
    for kinds, stages in batches:
        keys = [
            (sequence, *bounds)
            for sequence, bounds in zip(
                kinds.to_pylist(), stages.to_pylist(), strict=True
            )
        ]
        repairs = {}
        for sequence, start_stage, end_stage in set(keys):
            cost, audit = parser.repair(sequence, start_stage, end_stage)
            repairs[sequence, start_stage, end_stage] = (
                cost,
                audit,
                list(apply_repair(sequence, audit, start_stage)),
            )
        yield pa.array(map(repairs.get, keys), _ARROW_REPAIR)


def _compute_repair_options(kinds: pa.Array) -> pa.Array:
    return pa.array(
        map(RepairParser().options, kinds.to_pylist()), pa.list_(pa.list_(pa.int64()))
    )


def _choose_repair_options(options: pa.Array) -> pa.Array:
    return pa.array(
        map(RepairParser().choose, options.to_pylist()), pa.list_(pa.list_(pa.int64()))
    )


def _totals(parts: Iterable[dict]) -> dict:
    counts, audits, digest, separator = (
        dict.fromkeys(COUNT_COLUMNS, 0),
        [],
        sha256(),
        b"",
    )
    for part in parts:
        counts = {name: count + part[name] for name, count in counts.items()}
        audits.append(part["audit"])
        if part["lines"]:
            digest.update(separator + part["lines"].encode())
            separator = b"\n"
    return {**counts, "audit": "".join(audits), "repaired_sha256": digest.hexdigest()}
