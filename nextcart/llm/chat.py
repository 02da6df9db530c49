"""Repair the order of roles in conversations and render them for training.

A legal conversation is an optional system message, then user and assistant
messages in turn, ending with the assistant.  Real logs break this: roles
repeat, are missing or misnamed.  A minimum-cost path through the automaton
of legal turns decides for every turn whether it is kept, merged into the
message before it, given another role, or preceded by an empty message.  No
text is ever dropped.

The cost of a stretch of turns depends only on the states at its ends, so a
long conversation is cut into parts of ``PART_TURNS`` turns: each part is
summarised by its cheapest path between every two states, the summaries are
joined along the conversation, and each part is then rendered by itself.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from nextcart.llm.tables import ranked_within, read, stored

PART_TURNS = 1024

# What may follow: the roles of the message last written, "" before the first.
STATES = ("", "system", "user", "assistant")
NEXT = {"": ("system", "user"), "system": ("user",), "user": ("assistant",), "assistant": ("user",)}
ALIASES = {"human": "user", "prompter": "user", "gpt": "assistant", "bot": "assistant", "model": "assistant", "ai": "assistant"}

MERGE, RELABEL, INSERT = 1.0, 2.0, 3.0
NEVER = float("inf")


def known_role(role: str | None) -> str | None:
    """The role in its usual name, or None if it says nothing."""
    name = (role or "").strip().lower()
    name = ALIASES.get(name, name)
    return name if name in STATES[1:] else None


def _between(state: str, role: str) -> tuple[str, ...] | None:
    """The empty messages needed before ``role`` can follow ``state``; None if it never can."""
    if role in NEXT[state]:
        return ()
    if role == "system":
        return None
    return next(((r,) for r in NEXT[state] if role in NEXT[r] and r != "system"), None)


def moves(role: str | None) -> dict[str, list[tuple[float, str, str, tuple[str, ...]]]]:
    """For each state: ``(cost, new state, action, empty messages)`` of all ways to write a turn."""
    out: dict[str, list] = {}
    for state in STATES:
        out[state] = []
        for new in STATES[1:]:
            relabel = 0.0 if new == role else RELABEL if role else RELABEL / 4
            if new == state:
                out[state].append((relabel + MERGE, new, "merge", ()))
            empty = _between(state, new)
            if empty is not None:
                out[state].append((relabel + INSERT * len(empty), new, "insert" if empty else "keep", empty))
    return out


MOVES = {role: moves(role) for role in (*STATES[1:], None)}
# Empty messages that complete a conversation left in this state.
CLOSING = {"": (), "system": ("user", "assistant"), "user": ("assistant",), "assistant": ()}


def cheapest(roles: list[str | None], start: str) -> tuple[dict[str, float], list[dict[str, tuple]]]:
    """The least cost of reaching every state from ``start``, and each turn's best move into it."""
    costs, back = {start: 0.0}, []
    for role in roles:
        new: dict[str, float] = {}
        best: dict[str, tuple] = {}
        for state, cost in costs.items():
            for extra, to, action, empty in MOVES[role][state]:
                if cost + extra < new.get(to, NEVER):
                    new[to], best[to] = cost + extra, (state, action, empty)
        costs = new
        back.append(best)
    return costs, back


def transfer(roles: list[str | None]) -> list[float]:
    """The least cost between every two states over these turns, row by row."""
    return [cheapest(roles, a)[0].get(b, NEVER) for a in STATES for b in STATES]


def join_parts(parts: list[list[float]]) -> list[str]:
    """The states between parts, from the start to the end, on the cheapest whole path."""
    n = len(STATES)
    ahead = [[INSERT * len(CLOSING[s]) for s in STATES]]
    for matrix in reversed(parts):
        ahead.append([min(matrix[a * n + b] + ahead[-1][b] for b in range(n)) for a in range(n)])
    ahead.reverse()
    path = [0]
    for i, matrix in enumerate(parts):
        path.append(min(range(n), key=lambda b: matrix[path[-1] * n + b] + ahead[i + 1][b]))
    return [STATES[s] for s in path]


def _open(role: str) -> str:
    return f"<|im_start|>{role}\n"


CLOSE = "<|im_end|>\n"


def render(turns: list[tuple[str | None, str]], start: str, end: str, last: bool) -> dict:
    """The text of one part, from state ``start`` to ``end``, with counts of the repairs.

    Joining the texts of a conversation's parts gives the whole of it: a
    message left open at the end of a part is closed or continued by the next.
    """
    roles = [known_role(r) for r, _ in turns]
    costs, back = cheapest(roles, start)
    state, steps = end, []
    for best in reversed(back):
        before, action, empty = best[state]
        steps.append((before, state, action, empty))
        state = before
    pieces, inserted = [], 0
    for (before, after, action, empty), (_, text) in zip(reversed(steps), turns):
        if action == "merge":
            pieces.append("\n\n")
        else:
            pieces.append(CLOSE if before else "")
            pieces.extend(_open(role) + CLOSE for role in empty)
            pieces.append(_open(after))
            inserted += len(empty)
        pieces.append(text or "")
    if last and end:
        pieces.append(CLOSE)
        pieces.extend(_open(role) + CLOSE for role in CLOSING[end])
        inserted += len(CLOSING[end])
    return {
        "text": "".join(pieces),
        "merged": sum(s[2] == "merge" for s in steps),
        "relabelled": sum(s[1] != r for s, r in zip(reversed(steps), roles)),
        "inserted": inserted,
    }


RENDERED = (
    T.StructType()
    .add("text", T.StringType())
    .add("merged", T.IntegerType())
    .add("relabelled", T.IntegerType())
    .add("inserted", T.IntegerType())
)


@F.pandas_udf(T.ArrayType(T.DoubleType()))
def _transfers(roles: pd.Series) -> pd.Series:
    return roles.map(lambda part: transfer([known_role(r) for r in part]))


@F.pandas_udf(T.ArrayType(T.StringType()))
def _paths(parts: pd.Series) -> pd.Series:
    return parts.map(lambda p: join_parts([list(m) for m in p]))


@F.pandas_udf(RENDERED)
def _rendered(roles: pd.Series, texts: pd.Series, start: pd.Series, end: pd.Series, last: pd.Series) -> pd.DataFrame:
    rows = zip(roles, texts, start, end, last)
    return pd.DataFrame([render(list(zip(r, t)), s, e, final) for r, t, s, e, final in rows], columns=["text", "merged", "relabelled", "inserted"])


def format_conversations(turns: DataFrame, part_turns: int = PART_TURNS) -> DataFrame:
    """One row per conversation with its repaired, rendered text; long ones take several parts.

    ``turns`` has ``conv_id, turn, role, text``.  Turns with equal numbers are
    ordered by role and text; a null text is empty; rows without ``conv_id``
    form one conversation.  A conversation's text is that of its parts in
    order of ``part``.
    """
    wanted = turns.select("conv_id", "turn", "role", "text")
    placed = ranked_within(wanted, "conv_id", ["turn", "role", "text"], "_at")
    parts = stored(
        placed.groupBy("conv_id", F.floor(F.col("_at") / part_turns).cast("int").alias("part"))
        .agg(F.array_sort(F.collect_list(F.struct("_at", "role", "text"))).alias("_turns"))
        .select("conv_id", "part", F.col("_turns.role").alias("_roles"), F.col("_turns.text").alias("_texts")),
        "conversation-parts",
    )
    summaries = parts.select("conv_id", "part", _transfers("_roles").alias("_costs"))
    paths = summaries.groupBy("conv_id").agg(F.array_sort(F.collect_list(F.struct("part", "_costs"))).alias("_parts"))
    paths = paths.select(F.col("conv_id").alias("_conv"), _paths(F.col("_parts._costs")).alias("_path"))
    joined = parts.join(paths, parts["conv_id"].eqNullSafe(paths["_conv"]))
    out = _rendered(
        "_roles", "_texts", F.get("_path", F.col("part")), F.get("_path", F.col("part") + 1), F.col("part") + 2 == F.size("_path")
    )
    return joined.select("conv_id", "part", F.size("_roles").alias("turns"), out.alias("_out")).select("conv_id", "part", "turns", "_out.*")


def chat_training_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stored conversations as legal, rendered training texts."""
    return format_conversations(read(spark, data_dir, "conversations"))
