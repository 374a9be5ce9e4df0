"""Chat formatting: repair each conversation's roles at minimum cost, then render it for training.

Conversations are split into parts with a bounded number of turns, so none has to fit in one task.
For multi-part conversations, each part computes its minimum repair cost between every pair of
states. A second dynamic program over these cost tables selects the boundary states, which keeps
the repair globally optimal. If there are too many tables for one task, groups of consecutive
tables are reduced recursively in the same way.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import lru_cache
from itertools import groupby
from operator import itemgetter

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    collect_set,
    create_map,
    floor,
    isnull,
    lit,
    lower,
    octet_length,
    replace,
    sort_array,
    struct,
    trim,
    try_element_at,
    when,
    xxhash64,
)

from talkdex.llm.columns import sanitized_text
from talkdex.llm.totals import assign_range_buckets, with_total_before
from talkdex.llm.turns import START_STATE, Edit, Repair, TurnRules
from talkdex.operators.keyed import broadcast_if_small
from talkdex.operators.tasks import Step, expand_rows
from talkdex.session import checkpoint_to_parquet, task_count

# Maps alternative role names found in chat logs to canonical roles.
ROLE_ALIASES = {
    "human": "user",
    "ai": "assistant",
    "bot": "assistant",
    "gpt": "assistant",
    "model": "assistant",
    "developer": "system",
    "function": "tool",
}

_FORMATTED_SCHEMA = (
    "n_turns INT, roles ARRAY<STRING>, n_merged INT, n_relabelled INT, n_inserted INT, "
    "cost BIGINT, text STRING, loss_spans ARRAY<STRUCT<start: INT, end: INT>>"
)
_COST_SCHEMA = "entry STRING, state STRING, cost BIGINT"
_REPAIR_CACHE_SIZE = 256


@dataclass(frozen=True)
class ChatTemplate:
    """Message delimiters, ChatML by default. Loss is computed on ``trained_role`` turns.

    ``marker`` is escaped as ``defused_marker`` in turn text, so text cannot inject a delimiter.
    """

    opening: str = "<|im_start|>{role}\n"
    ending: str = "<|im_end|>\n"
    between_merged: str = "\n\n"
    trained_role: str = "assistant"
    marker: str = "<|im_"
    defused_marker: str = "< |im_"


def format_chats(
    turns: DataFrame,
    rules: TurnRules = TurnRules(),
    template: ChatTemplate = ChatTemplate(),
    part_turns: int = 4096,
) -> DataFrame:
    """Repair and render conversations in parts of at most ``part_turns`` turns.

    Returns one row per ``conv_id`` and zero-based ``part``, with the rendered ``text``, the
    ``roles`` of the messages that start in it, its repair counts and ``cost``, and ``loss_spans``
    (the code point ranges of the trained role's turns). Concatenating a conversation's parts in
    order gives its full text.

    Text is never dropped or truncated, and null text is treated as empty. Exact duplicate rows
    are removed. Ties on turn number are broken by role and text, and unnumbered turns sort last.
    Roles are trimmed and lowercased. A row with a null ``conv_id`` is its own conversation.
    Other columns are ignored, and empty input returns no rows.
    """
    if part_turns < 1:
        raise ValueError("part_turns must be at least 1")
    turn_number = col("turn").cast("long")
    aliases = create_map(*(lit(name) for pair in ROLE_ALIASES.items() for name in pair))
    role = lower(trim("role"))
    escaped_text = replace(
        sanitized_text(), lit(template.marker), lit(template.defused_marker)
    )
    fallback_key = when(isnull("conv_id"), xxhash64("turn", "role", "text")).alias(
        "stray"
    )
    turn = struct(
        turn_number.isNull().alias("is_unnumbered"),
        turn_number.alias("number"),
        coalesce(try_element_at(aliases, role), role).alias("role"),
        escaped_text.alias("text"),
    )
    normalized = turns.select(
        struct("conv_id", fallback_key).alias("chat"), turn.alias("turn")
    )

    def make_renderer() -> Step:
        get_repairs = _make_cached_repairer(rules)

        def render(
            input_roles: list,
            texts: list,
            entry_state: str | None,
            exit_state: str | None,
        ) -> Iterator:
            repairs = get_repairs(entry_state or START_STATE, tuple(input_roles))
            costs = {state: repair.cost for state, repair in repairs.items()}
            state = exit_state or _min_cost_final_state(costs, rules)
            edits = repairs[state].edits
            closing_roles = () if exit_state else rules.closing(state)
            roles, text, loss_spans = _render(
                edits, closing_roles, texts, bool(entry_state), template
            )
            yield (
                len(input_roles),
                roles,
                sum(edit.merged for edit in edits),
                sum(edit.role != role for edit, role in zip(edits, input_roles)),
                sum(len(edit.inserted) for edit in edits) + len(closing_roles),
                costs[state] + rules.insert_cost * len(closing_roles),
                text if exit_state else text + template.ending,
                loss_spans,
            )

        return render

    input_cols = ["given", "texts", "entry", "seam"]
    parts = _plan_parts(normalized, rules, part_turns)
    formatted = expand_rows(
        parts, make_renderer, input_cols, _FORMATTED_SCHEMA, drops=input_cols
    )
    return formatted.select("chat.conv_id", *formatted.drop("chat").columns)


def _make_cached_repairer(
    rules: TurnRules,
) -> Callable[[str, tuple], dict[str, Repair]]:
    """Memoize ``rules.repairs``, since most conversations share a few role sequences."""
    return lru_cache(_REPAIR_CACHE_SIZE)(rules.repairs)


def _min_cost_final_state(costs: dict[str, int], rules: TurnRules) -> str:
    return min(
        costs,
        key=lambda state: costs[state] + rules.insert_cost * len(rules.closing(state)),
    )


def _plan_parts(turns: DataFrame, rules: TurnRules, part_turns: int) -> DataFrame:
    """Split each ``chat`` into parts with an entry state (``entry``) and exit state (``seam``).

    Turn ranking and transition costs are computed only for chats that exceed one part.
    """
    turn_counts = turns.groupBy("chat").count()
    long_chats = checkpoint_to_parquet(
        turn_counts.filter(col("count") > part_turns).select("chat"), "long-chats"
    )
    if long_chats.isEmpty():
        return _build_single_parts(turns)
    long_chats = broadcast_if_small(
        long_chats, octet_length(col("chat").cast("string"))
    )
    bucketed = assign_range_buckets(
        turns.join(long_chats, "chat", "semi").distinct(), ["chat", "turn"]
    )
    ranked = with_total_before(bucketed, ["chat"], ["turn"], lit(1))
    ranked = ranked.withColumn("part", floor(col("before") / part_turns))
    parts = checkpoint_to_parquet(_collect_turns(ranked), "chat-parts")
    boundary_states = _solve_boundary_states(
        _compute_transition_costs(parts, rules), rules, max(part_turns, 2)
    )
    single_parts = _build_single_parts(turns.join(long_chats, "chat", "anti"))
    return single_parts.unionByName(parts.join(boundary_states, ["chat", "part"]))


def _build_single_parts(turns: DataFrame) -> DataFrame:
    return _with_null_boundary_states(
        _collect_turns(turns.withColumn("part", lit(0).cast("long")))
    )


def _with_null_boundary_states(parts: DataFrame) -> DataFrame:
    """Add null ``entry`` and ``seam`` columns, marking each part as first and last in its chat."""
    return parts.withColumns(dict.fromkeys(("entry", "seam"), lit(None).cast("string")))


def _collect_turns(turns: DataFrame) -> DataFrame:
    parts = turns.groupBy("chat", "part").agg(
        sort_array(collect_set("turn")).alias("turns")
    )
    return parts.selectExpr(
        "chat", "part", "turns.role AS given", "turns.text AS texts"
    )


def _compute_transition_costs(parts: DataFrame, rules: TurnRules) -> DataFrame:
    """Compute each part's minimum ``cost`` from every ``entry`` state to every exit ``state``."""

    def make_cost_step() -> Step:
        get_repairs = _make_cached_repairer(rules)

        def compute_costs(input_roles: list) -> Iterator[tuple]:
            for entry_state in rules.follows:
                for state, repair in get_repairs(
                    entry_state, tuple(input_roles)
                ).items():
                    yield entry_state, state, repair.cost

        return compute_costs

    role_sequences = parts.drop("texts").repartition(
        task_count(parts.sparkSession), "chat", "part"
    )
    return expand_rows(
        role_sequences, make_cost_step, ["given"], _COST_SCHEMA, drops=["given"]
    )


def _solve_boundary_states(
    transition_costs: DataFrame, rules: TurnRules, parts_per_group: int
) -> DataFrame:
    """Find each part's ``entry`` and ``seam`` states on the minimum-cost path through its chat.

    A task processes a group of up to ``parts_per_group`` consecutive parts. If a chat has several
    groups, each is treated as one part, and the group boundaries are solved recursively first.
    """

    def compute_group_costs(cost_table: list[dict]) -> Iterator[tuple]:
        for entry_state in rules.follows:
            for state, (cost, _) in _find_min_cost_paths(
                cost_table, entry_state
            ).items():
                yield entry_state, state, cost

    def backtrack(
        cost_table: list[dict], entry_state: str | None, exit_state: str | None
    ) -> Iterator[tuple]:
        paths = _find_min_cost_paths(cost_table, entry_state or START_STATE)
        costs = {state: cost for state, (cost, _) in paths.items()}
        _, backpointer = paths[exit_state or _min_cost_final_state(costs, rules)]
        while backpointer:
            part, prev_state, backpointer = backpointer
            yield part, prev_state if backpointer else entry_state, exit_state
            exit_state = prev_state

    cost_table = sort_array(collect_list(struct("part", "entry", "state", "cost")))
    groups = transition_costs.groupBy("chat", floor(col("part") / parts_per_group)).agg(
        cost_table
    )
    groups = checkpoint_to_parquet(groups.toDF("chat", "part", "table"), "chat-prices")
    if groups.filter("part > 0").isEmpty():
        groups = _with_null_boundary_states(groups)
    else:
        group_costs = expand_rows(
            groups,
            lambda: compute_group_costs,
            ["table"],
            _COST_SCHEMA,
            drops=["table"],
        )
        groups = groups.join(
            _solve_boundary_states(group_costs, rules, parts_per_group),
            ["chat", "part"],
        )
    output_schema = "part BIGINT, entry STRING, seam STRING"
    return expand_rows(
        groups,
        lambda: backtrack,
        ["table", "entry", "seam"],
        output_schema,
        drops=["table"],
    )


def _find_min_cost_paths(
    cost_table: list[dict], entry_state: str
) -> dict[str, tuple[int, tuple]]:
    """Map each final state to its minimum cost from ``entry_state`` and its backpointer chain."""
    paths = {entry_state: (0, None)}
    for part, transitions in groupby(cost_table, itemgetter("part")):
        next_paths = {}
        for transition in transitions:
            if transition["entry"] in paths:
                prev_cost, backpointer = paths[transition["entry"]]
                cost = prev_cost + transition["cost"]
                if (
                    transition["state"] not in next_paths
                    or cost < next_paths[transition["state"]][0]
                ):
                    next_paths[transition["state"]] = cost, (
                        part,
                        transition["entry"],
                        backpointer,
                    )
        paths = next_paths
    return paths


def _render(
    edits: Sequence[Edit],
    closing_roles: Sequence[str],
    texts: Sequence[str],
    is_continuation: bool,
    template: ChatTemplate,
) -> tuple[list[str], str, list[tuple[int, int]]]:
    """Return a part's roles, text and loss spans, leaving its last message unterminated."""
    turns = []
    for edit, text in zip(edits, texts):
        turns += [
            *((role, False, "") for role in edit.inserted),
            (edit.role, edit.merged, text),
        ]
    turns += [(role, False, "") for role in closing_roles]
    roles = []
    fragments = []
    loss_spans = []
    length = 0
    for role, is_merged, text in turns:
        if is_merged:
            prefix = template.between_merged
        else:
            ending = template.ending if is_continuation or fragments else ""
            prefix = ending + template.opening.format(role=role)
            roles.append(role)
        fragments += [prefix, text]
        length += len(prefix) + len(text)
        if text and role == template.trained_role:
            loss_spans.append((length - len(text), length))
    return roles, "".join(fragments), loss_spans
