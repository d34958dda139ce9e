"""Chat formatting with the cheapest repair of each conversation's roles.

A legal conversation may open with a system turn; then user and assistant take
turns, and the assistant has the last word.  Stored conversations break this in
many ways.  A turn can be merged into the one before, given another role, or get
an empty turn put before it, each at a cost.  Dynamic programming over the state
(who spoke last) finds the repair with the lowest total; equal costs go to the
smaller change of the first turn that differs.

Each turn is rendered on its own: the strings of a conversation, joined in order
of ``position``, are its training text.  Conversations are cut into segments of
at most ``SEGMENT`` turns.  A segment is summed up by its cheapest cost between
any two states, which is all that is needed to choose the states at the cuts, so
no conversation is ever held whole.

Defined cases: roles compare without case and outer blanks; an unknown or null
role can become any at a low cost; a null text is empty; equal turn numbers are
ordered by role and text; turns with a null conv_id form one conversation.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dealscope.plans.outputs import stage
from dealscope.session import new_run_dir, tables

SEGMENT = 1 << 14
MERGE, RELABEL, INSERT, NAME = 1.0, 2.0, 3.0, 0.5
#: States: nobody has spoken yet, or who spoke last.
_STATES = ["start", "system", "user", "assistant"]
_NEXT = {0: [1, 2], 1: [2], 2: [3], 3: [2]}
OPEN, CLOSE = "<|im_start|>{}\n", "<|im_end|>\n"


def _steps() -> tuple[np.ndarray, np.ndarray]:
    """Cost of every step by (role, state before, state after), and the empty
    turns it needs: 0 none, 4 a merge instead, else the state of the empty turn."""
    cost, how = np.full((5, 4, 4), np.inf), np.zeros((5, 4, 4), int)
    for role in range(1, 5):
        for before in range(4):
            for after in range(1, 4):
                ways = [(0.0, 0)] if after in _NEXT[before] else []
                ways += [(MERGE, 4)] if after == before else []
                ways += [(INSERT, between) for between in _NEXT[before] if after in _NEXT[between]]
                if ways:
                    best = min(ways)
                    # Turning speech into instructions, or back, changes more than a swap.
                    named = (0.0 if role == after else NAME if role == 4
                             else RELABEL * (2 if 1 in (role, after) else 1))
                    cost[role, before, after], how[role, before, after] = best[0] + named, best[1]
    return cost, how


_COST, _HOW = _steps()
#: What the end of a conversation costs in each state: empty turns up to the assistant's.
_END = np.array([0.0, 2 * INSERT, INSERT, 0.0])


def _roles(column: pa.ChunkedArray) -> list[int]:
    names = {name: k for k, name in enumerate(_STATES) if k}
    return [names.get((r or "").strip().lower(), 4) for r in column.to_pylist()]


def _conversations(table: pa.Table):
    """The stretches of rows with equal conv_id, in order."""
    names = table["conv_id"].to_pylist()
    cuts = [0, *(k for k in range(1, len(names)) if names[k] != names[k - 1]), len(names)]
    return [(names[a], a, b) for a, b in zip(cuts, cuts[1:])]


def _sum_up(group: pa.Table) -> pa.Table:
    """Cheapest costs between all states for the first and last conversation."""
    group = group.sort_by("position")
    parts, roles, out = _conversations(group), _roles(group["role"]), []
    for name, a, b in dict.fromkeys([parts[0], parts[-1]]):
        total = np.where(np.eye(4) > 0, 0.0, np.inf)
        for role in roles[a:b]:
            total = (total[:, :, None] + _COST[role][None]).min(axis=1)
        out.append((name, group["segment"][0].as_py(), total.ravel().tolist()))
    return pa.table({"conv_id": pa.array([x[0] for x in out], pa.int64()),
                     "segment": pa.array([x[1] for x in out], pa.int64()),
                     "costs": pa.array([x[2] for x in out], pa.list_(pa.float64()))})


def _best_path(costs: list[np.ndarray], start: int, last: np.ndarray) -> list[int]:
    """The states of the cheapest path from ``start``, with ``last`` added at its end."""
    total, back = np.where(np.arange(4) == start, 0.0, np.inf), []
    for cost in costs:
        through = total[:, None] + cost
        back.append(through.argmin(axis=0))
        total = through.min(axis=0)
    path = [int((total + last).argmin())]
    for origin in reversed(back):
        path.append(int(origin[path[-1]]))
    return path[::-1]


def _join_up(group: pa.Table) -> pa.Table:
    """The states in which a conversation enters and leaves each of its segments."""
    group = group.sort_by("segment")
    path = _best_path([np.array(c).reshape(4, 4) for c in group["costs"].to_pylist()], 0, _END)
    return pa.table({"segment": group["segment"], "conv_id": group["conv_id"],
                     "enter": pa.array(path[:-1], pa.int64()), "leave": pa.array(path[1:], pa.int64()),
                     "last": pa.array([k == len(group) - 1 for k in range(len(group))])})


def _render(group: pa.Table, cuts: pa.Table) -> pa.Table:
    """Repair and render the turns of a segment."""
    group = group.sort_by("position")
    known = {r["conv_id"]: r for r in cuts.to_pylist()}
    roles, texts = _roles(group["role"]), group["text"].to_pylist()
    final, actions, rendered = [], [], []
    for name, a, b in _conversations(group):
        cut = known.get(name, {"enter": 0, "last": True})
        last = _END if cut["last"] else np.where(np.arange(4) == cut["leave"], 0.0, np.inf)
        path = _best_path([_COST[r] for r in roles[a:b]], cut["enter"], last)
        for k, (before, after) in enumerate(zip(path, path[1:]), a):
            how = _HOW[roles[k], before, after]
            empty = OPEN.format(_STATES[how]) + CLOSE if 0 < how < 4 else ""
            lead = "\n" if how == 4 else (CLOSE if before else "") + empty + OPEN.format(
                _STATES[after])
            # A text can't end its own turn or open another one.
            text = (texts[k] or "").replace("<|im_", "<| im_")
            end = ""
            if k == b - 1 and cut["last"]:
                end = CLOSE + "".join(OPEN.format(_STATES[s]) + CLOSE for s in range(after + 1, 4))
            final.append(_STATES[after])
            actions.append("+".join(
                word for word, true in (("merge", how == 4), ("insert", bool(empty)),
                                        ("relabel", roles[k] != after), ("complete", len(end) > len(CLOSE)))
                if true) or "keep")
            rendered.append(lead + text + end)
    return pa.table({"conv_id": group["conv_id"], "turn": group["turn"],
                     "position": group["position"], "role": pa.array(final, pa.string()),
                     "action": pa.array(actions, pa.string()),
                     "rendered": pa.array(rendered, pa.string())})


def format_conversations(turns: DataFrame, path: str) -> DataFrame:
    """Repaired and rendered ``turns`` (conv_id, turn, role, text): conv_id, turn,
    position, role, action and rendered, one row per stored turn."""
    keys = ["conv_id", "turn", "role", "text"]
    ordered = stage(
        turns.select(F.col("conv_id").cast("long").alias("conv_id"),
                     F.col("turn").cast("long").alias("turn"), "role", "text")
        .repartitionByRange(*keys).sortWithinPartitions(*keys)
        .withColumn("position", F.monotonically_increasing_id())
        .withColumn("segment", F.floor(F.col("position") / SEGMENT)), f"{path}/turns")

    def sum_up(group: pa.Table) -> pa.Table:
        return _sum_up(group)

    def join_up(group: pa.Table) -> pa.Table:
        return _join_up(group)

    def render(group: pa.Table, cuts: pa.Table) -> pa.Table:
        return _render(group, cuts)

    edges = ordered.select("conv_id", "role", "position", "segment").groupBy(
        "segment").applyInArrow(sum_up, "conv_id long, segment long, costs array<double>")
    cuts = stage(edges.groupBy("conv_id").applyInArrow(
        join_up, "segment long, conv_id long, enter long, leave long, last boolean"), f"{path}/cuts")
    return ordered.groupBy("segment").cogroup(cuts.groupBy("segment")).applyInArrow(
        render, "conv_id long, turn long, position long, role string, action string, "
        "rendered string")


def format_all_conversations(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stored conversations with repaired roles, ready for training."""
    return format_conversations(tables(spark, data_dir, "conversations"),
                                new_run_dir(spark, "chat"))
