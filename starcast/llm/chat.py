"""Chat formatting with minimum-cost role repair.

Chat logs often violate the turn order that a template expects: consecutive user messages, missing
roles, or an assistant message first. Dynamic programming over the automaton of valid turns finds
the lowest-cost merges, relabellings and empty-turn insertions that make a conversation valid. No
text is dropped.

Each output row is a complete training example: a valid, size-bounded chat with every turn closed,
and a loss mask over that row's text.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from math import inf

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    call_function,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    create_map,
    flatten,
    greatest,
    inline,
    lag,
    least,
    lit,
    lower,
    nvl2,
    octet_length,
    replace,
    sort_array,
    struct,
    trim,
    try_element_at,
)
from pyspark.sql.pandas.types import from_arrow_schema

from starcast.llm.documents import text_or_empty
from starcast.operators.joins import lookup
from starcast.operators.ranking import running_total_within
from starcast.sources.scratch import materialise, materialise_with_aggregates

# The automaton's state is the role of the current turn. Unrecognised roles map to UNKNOWN_ROLE.
ROLES = ("system", "user", "assistant", "tool")
SYSTEM, USER, ASSISTANT, TOOL, START = STATES = range(5)
UNKNOWN_ROLE = len(ROLES)
ROLE_TRANSITIONS = {
    START: (SYSTEM, USER),
    SYSTEM: (USER,),
    USER: (ASSISTANT,),
    ASSISTANT: (USER, TOOL),
    TOOL: (ASSISTANT,),
}
# Common alternative names for the roles.
ROLE_ALIASES = {
    "developer": SYSTEM,
    "human": USER,
    "ai": ASSISTANT,
    "bot": ASSISTANT,
    "gpt": ASSISTANT,
    "model": ASSISTANT,
    "function": TOOL,
}
ROUTE_SCHEMA = "chat STRUCT<conv_id BIGINT>, piece BIGINT, entry INT, leave INT"
RENDERED_SCHEMA = pa.schema(
    {
        "conv_id": pa.int64(),
        "part": pa.int32(),
        "n_parts": pa.int32(),
        "text": pa.string(),
        "roles": pa.list_(pa.string()),
        "assistant_spans": pa.list_(
            pa.struct({"start": pa.int64(), "end": pa.int64()})
        ),
        "n_messages": pa.int64(),
        "n_merged": pa.int64(),
        "n_relabelled": pa.int64(),
        "n_inserted": pa.int64(),
        "cost": pa.float64(),
    }
)


@dataclass(frozen=True)
class RepairCosts:
    """Cost of each repair operation. `label` applies when a message's role is unknown."""

    merge: float = 1.0
    insert: float = 2.0
    relabel: float = 4.0
    label: float = 0.5


@dataclass(frozen=True)
class ChatTemplate:
    """Template for rendering turns, ChatML by default. `markers` are escaped in message text."""

    opening: str = "<|im_start|>{role}\n"
    closing: str = "<|im_end|>\n"
    joiner: str = "\n\n"
    markers: tuple[str, ...] = ("<|im_start|>", "<|im_end|>")


@dataclass(frozen=True)
class Transition:
    """The minimum-cost transition between two states for one message."""

    cost: float
    inserted: tuple[int, ...] = ()
    merged: bool = False


class RepairAutomaton:
    """Weighted automaton of valid turn orders, with repair costs as transition weights."""

    def __init__(self, costs: RepairCosts):
        self._costs = costs
        self.moves = [
            [[self._move(role, state, target) for target in STATES] for state in STATES]
            for role in range(UNKNOWN_ROLE + 1)
        ]
        self._prices = np.array(
            [[[t.cost for t in row] for row in table] for table in self.moves]
        )
        # A conversation must end with an assistant turn.
        self.endings = [
            (*_find_filler_turns(state, ASSISTANT), ASSISTANT) for state in STATES
        ]
        self.endings[ASSISTANT] = ()
        self.ending_costs = np.array(
            [costs.insert * len(ending) for ending in self.endings]
        )

    def steps(self, roles: Sequence[int]) -> np.ndarray:
        """Return the state-to-state transition cost matrix for each message."""
        return self._prices[list(roles)]

    def cheapest_path(
        self, matrices: np.ndarray, entry_state: int, exit_state: int | None
    ) -> list[int]:
        """Return the state after each step of the minimum-cost path.

        The path ends in `exit_state`. If that is None, it may end in any state, and the cost of
        ending the conversation from there is included.
        """
        cost_to_go = (
            self.ending_costs
            if exit_state is None
            else np.where(np.equal(STATES, exit_state), 0, inf)
        )
        successors = []
        for matrix in matrices[::-1]:
            total_costs = matrix + cost_to_go
            successors.append(total_costs.argmin(axis=1))
            cost_to_go = total_costs.min(axis=1)
        path = [entry_state]
        for successor in reversed(successors):
            path.append(int(successor[path[-1]]))
        return path[1:]

    def starts_exchange(self, role: int, state: int, target: int) -> bool:
        """Return whether splitting the chat before this step would render the same turns."""
        transition = self.moves[role][state][target]
        initial = self.moves[role][START][target]
        same_turns = (*self.endings[state], *initial.inserted) == transition.inserted
        return state == START or (same_turns and not transition.merged)

    def _move(self, role: int, state: int, target: int) -> Transition:
        if target == START:
            return Transition(inf)
        costs = self._costs
        role_cost = (
            0.0
            if role == target
            else costs.label if role == UNKNOWN_ROLE else costs.relabel
        )
        candidates = [
            (
                Transition(role_cost + costs.merge, merged=True)
                if state == target
                else Transition(inf)
            )
        ]
        if (filler_turns := _find_filler_turns(state, target)) is not None:
            candidates.append(
                Transition(role_cost + costs.insert * len(filler_turns), filler_turns)
            )
        return min(candidates, key=lambda transition: transition.cost)


def format_chats(
    messages_df: DataFrame,
    costs: RepairCosts = RepairCosts(),
    template: ChatTemplate = ChatTemplate(),
    part_messages: int = 2_000,
    part_bytes: int = 2**24,
) -> DataFrame:
    """Repair and render conversations given as `conv_id`, `turn`, `role` and `text`.

    Returns `conv_id`, a zero-based `part`, `n_parts`, the rendered `text`, the `roles` of its
    turns, `assistant_spans` (code point ranges of the assistant's message content in `text`, for a
    loss mask), `n_messages`, `n_merged`, `n_relabelled`, `n_inserted` and the total repair `cost`.

    Each conversation gets its globally minimum-cost repair, regardless of length. Whole exchanges
    are then packed into parts of at most `part_messages` and about `part_bytes`, so concatenating
    the parts in order gives the full rendering. Only an exchange larger than a third of a part may
    be split, in which case empty turns keep both sides valid. Individual messages are never split.
    A conversation's output depends only on its own messages.

    Messages are ordered by `turn` (nulls last), then by role and text. Null text is treated as
    empty, null or unrecognised roles as unknown, and duplicate rows as separate messages. Null ids
    form one conversation, other columns are ignored, and empty input gives empty output.
    """
    if part_messages < 3:
        raise ValueError("a part must have room for at least three messages")
    automaton = RepairAutomaton(costs)
    min_weight = max(1, part_bytes // part_messages)
    weighted_df = messages_df.select(
        struct(col("conv_id").cast("long").alias("conv_id")).alias("chat"),
        struct(
            col("turn").isNull().alias("unplaced"),
            "turn",
            _encode_role().alias("role"),
            _escape_markers(text_or_empty(), template.markers).alias("text"),
        ).alias("message"),
        greatest(octet_length(text_or_empty()), lit(min_weight)).alias("weight"),
    )
    sizes_df = weighted_df.groupBy("chat").agg(F.sum("weight").alias("total"))
    is_too_long = col("total") > min_weight * part_messages
    long_chats_df, stats = materialise_with_aggregates(
        sizes_df.where(is_too_long), chats=count("*")
    )

    short_df = (
        lookup(weighted_df, long_chats_df, "chat", "anti", frequency=long_chats_df)
        if stats["chats"]
        else weighted_df
    )
    single_part_cols = {
        "part": lit(0),
        "n_parts": lit(1),
        "path": lit(None).cast("array<int>"),
    }
    parts_df = _collect_messages(short_df, "chat").withColumns(single_part_cols)
    if stats["chats"]:
        long_df = lookup(
            weighted_df, long_chats_df, "chat", "semi", frequency=long_chats_df
        )
        chunks_df = _pieces(long_df, min_weight * (part_messages // 3))
        parts_df = parts_df.unionByName(
            _pack_parts(chunks_df, _routes(chunks_df, automaton), automaton)
        )
    render = partial(_render_batches, automaton, template)
    return parts_df.mapInArrow(render, from_arrow_schema(RENDERED_SCHEMA))


def _find_filler_turns(state: int, target: int) -> tuple[int, ...] | None:
    """Return the fewest turns to insert between `state` and `target`, or None if unreachable."""
    queue = [(state,)]
    for path in queue:
        if target in ROLE_TRANSITIONS[path[-1]]:
            return path[1:]
        queue += [
            (*path, role) for role in ROLE_TRANSITIONS[path[-1]] if role not in path
        ]
    return None


def _encode_role() -> Column:
    role_ids = {name: role_id for role_id, name in enumerate(ROLES)} | ROLE_ALIASES
    role_map = create_map(*(lit(item) for pair in role_ids.items() for item in pair))
    return coalesce(
        try_element_at(role_map, lower(trim(text_or_empty("role")))), lit(UNKNOWN_ROLE)
    )


def _escape_markers(text: Column, markers: Iterable[str]) -> Column:
    """Insert a space into each marker, so that message text cannot inject a turn boundary."""
    for marker in markers:
        text = replace(text, lit(marker), lit(f"{marker[0]} {marker[1:]}"))
    return text


def _collect_messages(df: DataFrame, *keys: str) -> DataFrame:
    grouped_df = df.groupBy(*keys).agg(
        sort_array(collect_list("message")).alias("listed")
    )
    return grouped_df.selectExpr(*keys, "listed.role AS roles", "listed.text AS texts")


def _pieces(df: DataFrame, chunk_weight: int) -> DataFrame:
    """Split each conversation into chunks of about `chunk_weight`, numbered from 0 in `piece`."""
    weight = least("weight", lit(chunk_weight))
    cumulative_df = running_total_within(df, "chat", ["message"], weight, "end")
    chunk_id = call_function("div", col("end") - weight, lit(chunk_weight))
    return materialise(
        _collect_messages(cumulative_df.withColumn("piece", chunk_id), "chat", "piece")
    )


def _routes(chunks_df: DataFrame, automaton: RepairAutomaton) -> DataFrame:
    """Return each chunk's entry and exit state in its conversation's minimum-cost repair.

    A chunk's messages reduce to one state-to-state cost matrix by min-plus multiplication. The
    shortest-path search used for single messages then runs over a conversation's chunk matrices.
    """

    @arrow_udf("array<double>")
    def compute_chunk_costs(role_lists: pa.Array) -> pa.Array:
        chunk_costs = []
        for roles in role_lists.to_pylist():
            acc, *matrices = automaton.steps(roles)
            for matrix in matrices:
                acc = (acc[:, :, None] + matrix).min(axis=1)
            chunk_costs.append(acc.ravel())
        return pa.array(chunk_costs, pa.list_(pa.float64()))

    def find_boundary_states(chunks: pa.Table) -> pa.Table:
        chunks = chunks.sort_by("piece")
        matrices = np.reshape(
            chunks["costs"].to_pylist(), (-1, len(STATES), len(STATES))
        )
        boundaries = automaton.cheapest_path(matrices, START, None)[:-1]
        for name, values in {
            "entry": [START, *boundaries],
            "leave": [*boundaries, None],
        }.items():
            chunks = chunks.append_column(name, pa.array(values, pa.int32()))
        return chunks.drop_columns("costs")

    costs_df = chunks_df.select(
        "chat", "piece", compute_chunk_costs("roles").alias("costs")
    )
    return materialise(
        costs_df.groupBy("chat").applyInArrow(find_boundary_states, ROUTE_SCHEMA)
    )


def _pack_parts(
    chunks_df: DataFrame, boundaries_df: DataFrame, automaton: RepairAutomaton
) -> DataFrame:
    """Regroup chunks into parts, each with the `path` of states of its repair.

    A part starts at a chunk's first exchange boundary, and earlier messages go to the previous
    part. A chunk with no exchange boundary is appended to the previous part, unless the previous
    chunk had none either.
    """

    @arrow_udf("path ARRAY<INT>, start INT")
    def repair_chunks(
        role_lists: pa.Array, entry_states: pa.Array, exit_states: pa.Array
    ) -> pa.Array:
        repairs = []
        for roles, entry_state, exit_state in zip(
            *(c.to_pylist() for c in (role_lists, entry_states, exit_states))
        ):
            path = automaton.cheapest_path(
                automaton.steps(roles), entry_state, exit_state
            )
            start_flags = map(
                automaton.starts_exchange, roles, [entry_state, *path], path
            )
            repairs.append(
                (
                    path,
                    next(
                        (i for i, is_start in enumerate(start_flags) if is_start), None
                    ),
                )
            )
        return pa.array(
            repairs, pa.struct({"path": pa.list_(pa.int32()), "start": pa.int32()})
        )

    join_keys = ["chat", "piece"]
    start = col("start")
    size = col("size")
    split_index = col("cut")
    repaired_df = chunks_df.join(boundaries_df, join_keys).withColumn(
        "repair", repair_chunks("roles", "entry", "leave")
    )
    chunk_window = Window.partitionBy("chat").orderBy("piece")
    starts_part = split_index < size
    splits_df = (
        repaired_df.select(*join_keys, "repair.start", F.size("roles").alias("size"))
        .withColumn(
            "cut", coalesce(start, nvl2(lag(start).over(chunk_window), size, lit(0)))
        )
        .withColumn(
            "next_part",
            count_if(starts_part).over(chunk_window) - starts_part.cast("int"),
        )
        .withColumn("n_parts", count_if(starts_part).over(Window.partitionBy("chat")))
    )
    array_cols = {"roles": "roles", "texts": "texts", "path": "repair.path"}

    def slice_chunk(part: Column, start_pos: Column, length: Column) -> Column:
        sliced = (
            F.slice(column, start_pos, length).alias(name)
            for name, column in array_cols.items()
        )
        return struct(part.alias("part"), struct("piece", *sliced).alias("share"))

    head = slice_chunk(col("next_part") - 1, lit(1), split_index)
    tail = slice_chunk(col("next_part"), split_index + 1, size - split_index)
    sorted_slices = sort_array(collect_list("share"))
    return (
        repaired_df.join(splits_df, join_keys)
        .select("chat", "n_parts", inline(array(head, tail)))
        .where(F.size("share.roles") > 0)
        .groupBy("chat", "part", "n_parts")
        .agg(*(flatten(sorted_slices[name]).alias(name) for name in array_cols))
    )


def _render_batches(
    automaton: RepairAutomaton,
    template: ChatTemplate,
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    render = partial(_render_part, automaton, template)
    for batch in batches:
        rendered = [
            row | row["chat"] | render(row["roles"], row["texts"], row["path"])
            for row in batch.to_pylist()
        ]
        yield pa.RecordBatch.from_pylist(rendered, RENDERED_SCHEMA)


def _render_part(
    automaton: RepairAutomaton,
    template: ChatTemplate,
    roles: list[int],
    texts: list[str],
    path: list[int] | None,
) -> dict:
    """Render one part as a valid chat using `path`, or its own minimum-cost repair if not given."""
    path = path or automaton.cheapest_path(automaton.steps(roles), START, None)
    transitions = [
        automaton.moves[r][s][t] for r, s, t in zip(roles, [START, *path], path)
    ]
    ending = automaton.endings[path[-1]]
    fragments, turns, spans, offset = [], [], [], 0

    def write(fragment: str) -> None:
        nonlocal offset
        fragments.append(fragment)
        offset += len(fragment)

    def open_turns(turn_roles: Iterable[int]) -> None:
        for role in turn_roles:
            write(template.closing if turns else "")
            write(template.opening.format(role=ROLES[role]))
            turns.append(ROLES[role])

    for transition, role, text in zip(transitions, path, texts):
        if transition.merged:
            write(template.joiner)
        else:
            open_turns([*transition.inserted, role])
        if role == ASSISTANT and text:
            spans.append({"start": offset, "end": offset + len(text)})
        write(text)
    open_turns(ending)
    write(template.closing)
    return {
        "text": "".join(fragments),
        "roles": turns,
        "assistant_spans": spans,
        "n_messages": len(roles),
        "n_merged": sum(t.merged for t in transitions),
        "n_relabelled": sum(
            original != repaired for original, repaired in zip(roles, path)
        ),
        "n_inserted": sum(len(t.inserted) for t in transitions) + len(ending),
        "cost": sum(t.cost for t in transitions) + automaton.ending_costs[path[-1]],
    }
