"""Detect faults in chat logs and repair their structure with minimum-cost edits.

Input rows are ``conv_id, turn, role, text``. Rows within a conversation are ordered by turn (nulls
first), then by role and text. A null role or text is treated as empty, and all rows with a null
``conv_id`` form one conversation. Other columns are ignored.

Text stays in the JVM; the repair UDFs receive one symbol per row. A conversation too large for one
task is split into pieces. Each piece is summarized as a small transition table, and only these
tables are chained to compute the boundary state on either side of each piece.
"""

from __future__ import annotations

import hashlib
from collections import Counter
from collections.abc import Iterable, Iterator
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema

from keyrepair.llm.alternation import (
    CLOSING,
    FINISHED,
    OTHER,
    START,
    STATES,
    UNUSABLE,
    BlockTransitionTables,
)
from keyrepair.llm.columns import text_or_empty
from keyrepair.llm.texts import ROW_BYTES, flatten, iter_blocks, map_texts
from keyrepair.scaling.joins import lookup_join
from keyrepair.scaling.ordering import SLICE_COL, assign_range_slices
from keyrepair.scaling.scratch import LARGE_ROW_WRITE_OPTIONS, materialize

MAX_PIECE_BYTES = 1 << 20
WHITESPACE = " \t\n\x0b\f\r"
SENTENCE_TERMINATORS = [".", "!", "?"]
VALID_ROLE_PAIRS = ["su", "ua", "au"]
FAULT_TYPES = ["blank", "duplicate", "truncated"]
METRIC_COLUMNS = ["gaps", *FAULT_TYPES, "illegal", "cost"]
MAX_LONG = 2**63 - 1

_PIECE_KEY = ["conversation", "piece"]
_TURN_ORDER = ["turn", "role", "text"]


def repair_conversations(
    df: DataFrame, max_piece_bytes: int = MAX_PIECE_BYTES
) -> DataFrame:
    """Return ``conv_id, piece, whole``, the ``METRIC_COLUMNS``, ``audit`` and repaired ``turns``.

    A conversation of up to ``max_piece_bytes`` produces one row, with ``whole`` set. A larger one
    produces several: sum their metrics, and concatenate their audits and turns in ``piece`` order.

    * Each row is counted under its first matching fault: ``blank`` if it is only whitespace,
      ``duplicate`` if an earlier row has the same role and text, ``truncated`` if it does not end
      with a sentence terminator.
    * ``gaps`` counts missing turn numbers, and ``illegal`` counts adjacent rows whose role initials
      are not in ``VALID_ROLE_PAIRS``.
    * ``audit`` is the edit script, one letter per edit: Keep costs 0, Rerole and Insert cost 2, and
      Delete costs 3. Retaining a truncated row costs 1 more. Blank and duplicate rows are always
      deleted. Ties between minimum-cost scripts are broken lexicographically.
    * ``turns`` has ``turn, role, text``. Inserted turns have a null turn number and empty text.

    Empty input produces empty output.
    """
    df = df.select(
        F.struct("conv_id").alias("conversation"),
        F.col("turn").cast("long"),
        *(text_or_empty(name).alias(name) for name in ("role", "text")),
    )
    tables = BlockTransitionTables()
    sizes = df.groupBy("conversation").agg(F.sum(_estimate_row_bytes()).alias("bytes"))
    large_keys = materialize(
        sizes.where(F.col("bytes") > max_piece_bytes).select("conversation")
    )
    if not large_keys.size:
        return _repair_pieces(_whole(df), tables)
    small_df, large_df = (
        lookup_join(df, large_keys.rows, ["conversation"], how, spread_by="turn")
        for how in ("left_anti", "left_semi")
    )
    pieces = _add_boundary_state(_split_into_pieces(large_df, max_piece_bytes), tables)
    return _repair_pieces(_whole(small_df), tables).unionByName(
        _repair_pieces(pieces, tables)
    )


def summarize_repairs(repairs: DataFrame) -> DataFrame:
    """Return the ``METRIC_COLUMNS``, ``audit`` and ``repaired_sha256`` for each conversation.

    The digest covers the repaired turns formatted as ``role:text`` lines. SHA-256 digests cannot be
    merged, so the pieces of a large conversation are streamed through the hash in order.
    """
    lines = F.transform(
        "turns", lambda turn: F.concat(turn["role"], F.lit(":"), turn["text"])
    )
    serialized_df = repairs.withColumn(
        "text", F.array_join(lines, "\n").cast("binary")
    ).drop("turns")
    unsplit_df = serialized_df.where("whole").select(
        "conv_id",
        *METRIC_COLUMNS,
        "audit",
        F.sha2("text", 256).alias("repaired_sha256"),
    )
    schema = unsplit_df.schema.toNullable()
    arrow_schema = to_arrow_schema(schema)

    def summarize_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        pieces = (
            piece for block in iter_blocks(batches) for piece in block.to_pylist()
        )
        for conv_id, group in groupby(pieces, itemgetter("conv_id")):
            yield pa.RecordBatch.from_pylist(
                [{"conv_id": conv_id} | _summarize_pieces(group)], arrow_schema
            )

    split_df = serialized_df.where("NOT whole").repartition("conv_id")
    return unsplit_df.union(
        split_df.sortWithinPartitions("conv_id", "piece").mapInArrow(
            summarize_partition, schema
        )
    )


def _summarize_pieces(pieces: Iterable[dict]) -> dict:
    metrics = Counter()
    audits = []
    digest = hashlib.sha256()
    separator = b""
    for piece in pieces:
        metrics.update({name: piece[name] for name in METRIC_COLUMNS})
        audits.append(piece["audit"])
        if piece["text"]:
            digest.update(separator + piece["text"])
            separator = b"\n"
    metrics["gaps"] = min(metrics["gaps"], MAX_LONG)
    return {**metrics, "audit": "".join(audits), "repaired_sha256": digest.hexdigest()}


def _estimate_row_bytes() -> Column:
    return F.octet_length("text").cast("long") + F.octet_length("role") + ROW_BYTES


def _whole(df: DataFrame) -> DataFrame:
    """Collect each conversation into a single piece, using one shuffle."""
    dedup_window = Window.partitionBy("conversation", "role", "text").orderBy("turn")
    flagged_df = df.repartition("conversation").withColumn(
        "seen", F.row_number().over(dedup_window) > 1
    )
    return _collect_sorted_rows(flagged_df, ["conversation"]).withColumns(
        {
            "piece": F.lit(0).cast("long"),
            "whole": F.lit(True),
            "symbols": F.concat(F.array_join("rows.symbol", ""), F.lit(CLOSING)),
            "previous": F.lit(None).cast("struct<turn long, initial string>"),
            "state": F.lit(START),
            "behind": F.lit(FINISHED),
        }
    )


def _split_into_pieces(df: DataFrame, max_piece_bytes: int) -> DataFrame:
    """Split conversations of any size into ``conversation, piece, rows`` records."""
    # Materialize so that the generated row IDs are stable across task retries.
    numbered_df = materialize(
        df.withColumn("copy", F.monotonically_increasing_id())
    ).rows
    sliced_df = assign_range_slices(
        numbered_df, ["conversation", *_TURN_ORDER, "copy"]
    ).withColumns(
        {"wording": F.unhex(F.sha2("text", 256)), "place": F.struct("turn", "copy")}
    )
    dedup_keys = ["conversation", "role", "wording"]
    first_occurrences = sliced_df.groupBy(dedup_keys).agg(F.min("place").alias("first"))
    slice_window = Window.partitionBy("conversation", SLICE_COL).orderBy(
        *_TURN_ORDER, "copy"
    )
    piece_index = F.floor(
        (F.sum(_estimate_row_bytes()).over(slice_window) - _estimate_row_bytes())
        / max_piece_bytes
    )
    flagged_df = lookup_join(
        sliced_df, first_occurrences, dedup_keys, spread_by="copy"
    ).withColumns(
        {
            "seen": F.col("place") != F.col("first"),
            "piece": F.shiftleft(F.col(SLICE_COL).cast("long"), 32) + piece_index,
        }
    )
    return materialize(
        _collect_sorted_rows(flagged_df, _PIECE_KEY), LARGE_ROW_WRITE_OPTIONS
    ).rows


def _collect_sorted_rows(df: DataFrame, keys: list[str]) -> DataFrame:
    """Collect each group's sorted ``rows`` with their ``fault``, role ``initial``, ``symbol``."""
    last_char = F.right(F.rtrim("text", F.lit(WHITESPACE)), F.lit(1))
    initial = F.col("initial")
    fault = (
        F.when(F.col("last") == "", "blank")
        .when(F.col("seen"), "duplicate")
        .when(~F.col("last").isin(SENTENCE_TERMINATORS), "truncated")
    )
    role_code = F.when(initial.isin(*"sua"), initial).otherwise(OTHER)
    symbol = (
        F.when(F.isnull("fault"), role_code)
        .when(F.col("fault") == "truncated", F.upper(role_code))
        .otherwise(UNUSABLE)
    )
    row = F.struct(*_TURN_ORDER, "seen", "fault", "initial", symbol.alias("symbol"))
    return (
        df.withColumns({"last": last_char, "initial": F.substring("role", 1, 1)})
        .withColumn("fault", fault)
        .groupBy(keys)
        .agg(F.sort_array(F.collect_list(row)).alias("rows"))
    )


def _add_boundary_state(pieces: DataFrame, tables: BlockTransitionTables) -> DataFrame:
    """Add each piece's ``previous`` row, suffix vector (``behind``) and initial ``state``."""

    def compute_backward_transitions(symbols: pa.Array) -> pa.Array:
        return _to_list_array(tables.vectors_before(*flatten(symbols)))

    @F.arrow_udf("array<int>")
    def compute_forward_transitions(
        symbols: pa.Array, suffix_vectors: pa.Array
    ) -> pa.Array:
        traces = (
            tables.trace(
                *flatten(symbols),
                np.full(len(symbols), state),
                suffix_vectors.to_numpy(),
            )
            for state in STATES
        )
        return _to_list_array(np.transpose([trace.states for trace in traces]))

    piece_window = Window.partitionBy("conversation").orderBy("piece")
    last_row = F.element_at("rows", -1)
    end_symbol = F.when(F.lead("piece").over(piece_window).isNull(), CLOSING).otherwise(
        ""
    )
    summaries = pieces.select(
        *_PIECE_KEY,
        F.array_join("rows.symbol", "").alias("symbols"),
        F.struct(*(last_row[name].alias(name) for name in ("turn", "initial"))).alias(
            "last"
        ),
    ).select(
        *_PIECE_KEY,
        F.concat("symbols", end_symbol).alias("symbols"),
        F.lag("last").over(piece_window).alias("previous"),
    )
    summaries = materialize(summaries.repartition(*_PIECE_KEY)).rows
    backward_transitions = map_texts(
        compute_backward_transitions, F.col("symbols"), "array<int>"
    )
    summaries = _propagate_across_pieces(
        summaries, backward_transitions, F.desc("piece"), FINISHED, "behind"
    )
    forward_transitions = compute_forward_transitions("symbols", "behind")
    summaries = _propagate_across_pieces(
        summaries, forward_transitions, F.asc("piece"), START, "state"
    )
    return pieces.join(summaries, _PIECE_KEY).withColumn("whole", F.lit(False))


def _propagate_across_pieces(
    pieces: DataFrame, transition: Column, order: Column, initial: int, output_col: str
) -> DataFrame:
    """Add each piece's input state, where ``transition`` maps its input to its output state."""

    def scan_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        conversation, state = None, initial
        for batch in batches:
            input_states = []
            for piece in batch.to_pylist():
                input_states.append(
                    state if piece["conversation"] == conversation else initial
                )
                conversation = piece["conversation"]
                state = piece["step"][input_states[-1]]
            yield batch.select(_PIECE_KEY).append_column(
                output_col, pa.array(input_states, pa.int32())
            )

    transitions_df = pieces.select(*_PIECE_KEY, transition.alias("step"))
    schema = pieces.select(
        *_PIECE_KEY, F.lit(initial).alias(output_col)
    ).schema.toNullable()
    sorted_df = transitions_df.repartition("conversation").sortWithinPartitions(
        "conversation", order
    )
    return materialize(
        pieces.join(sorted_df.mapInArrow(scan_partition, schema), _PIECE_KEY)
    ).rows


def _to_list_array(matrix: np.ndarray) -> pa.Array:
    lists = pa.FixedSizeListArray.from_arrays(matrix.ravel(), matrix.shape[1])
    return lists.cast(pa.list_(pa.int32()))


def _repair_pieces(pieces: DataFrame, tables: BlockTransitionTables) -> DataFrame:
    @F.arrow_udf(
        "struct<cost long, edits array<struct<letter string, row int, due string>>>"
    )
    def find_min_cost_edits(
        symbols: pa.Array, states: pa.Array, suffix_vectors: pa.Array
    ) -> pa.Array:
        trace = tables.trace(
            *flatten(symbols), states.to_numpy(), suffix_vectors.to_numpy()
        )
        expected_roles = pa.array(["user", "assistant"]).take(
            trace.assistant_due.view(np.int8)
        )
        fields = [
            pa.array(trace.letter).cast(pa.string()),
            trace.turn.astype(np.int32),
            expected_roles,
        ]
        edits = pa.StructArray.from_arrays(fields, ["letter", "row", "due"])
        edits_per_piece = pa.ListArray.from_arrays(
            trace.offsets.astype(np.int32), edits
        )
        return pa.StructArray.from_arrays(
            [trace.costs, edits_per_piece], ["cost", "edits"]
        )

    def apply_edit(edit: Column) -> Column:
        row = F.when(edit["letter"] != "I", F.get("rows", edit["row"]))
        return F.struct(
            row["turn"].alias("turn"),
            F.when(edit["letter"] == "K", row["role"])
            .otherwise(edit["due"])
            .alias("role"),
            F.coalesce(row["text"], F.lit("")).alias("text"),
        )

    def count_faults(fault_type: str) -> Column:
        return (
            F.size(F.filter("rows.fault", lambda fault: fault == fault_type))
            .cast("long")
            .alias(fault_type)
        )

    non_delete_edits = F.filter("best.edits", lambda edit: edit["letter"] != "D")
    return pieces.withColumn(
        "best", find_min_cost_edits("symbols", "state", "behind")
    ).select(
        "conversation.conv_id",
        "piece",
        "whole",
        _count_turn_gaps().alias("gaps"),
        *map(count_faults, FAULT_TYPES),
        _count_invalid_role_pairs().alias("illegal"),
        "best.cost",
        F.array_join("best.edits.letter", "").alias("audit"),
        F.transform(non_delete_edits, apply_edit).alias("turns"),
    )


def _count_turn_gaps() -> Column:
    """Count missing turn numbers, starting from the ``previous`` row. Capped at ``MAX_LONG``."""
    turns = F.array_compact(
        F.array_distinct(F.array_prepend("rows.turn", F.col("previous.turn")))
    )
    expected_count = F.array_max(turns).cast("decimal(20)") - F.array_min(turns) + 1
    return F.least(F.zeroifnull(expected_count - F.size(turns)), F.lit(MAX_LONG)).cast(
        "long"
    )


def _count_invalid_role_pairs() -> Column:
    prev_initials = F.array_prepend("rows.initial", F.col("previous.initial"))
    pairs = F.zip_with(
        prev_initials, "rows.initial", lambda prev, curr: F.concat(prev, curr)
    )
    return F.size(F.filter(pairs, lambda pair: ~pair.isin(VALID_ROLE_PAIRS))).cast(
        "long"
    )
