"""The cheapest edits that make a conversation's turns alternate, without blank, repeated or cut-off turns.

After an optional system turn, user and assistant take turns and the assistant has the last word.
A turn can be kept (K), given to the other role (R) or deleted (D), and an empty one inserted (I).
Dynamic programming from the last turn to the first finds the least cost from every place and
role that stood last.  Edits that cost as little form a graph; its nodes are ranked by the letters
ahead of them, first by one letter and then by two, four, eight and so on, each time from the ranks of
two halves.  The ranks decide between cheapest paths, and the doubled pointers then spell the
chosen one, the audit.

Texts never gather: the edits are found from one byte a turn, and the turns then pass by their
conversation's audit in order, one at a time.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache
from itertools import groupby
from math import inf

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from jobtrail.llm.common import arrow_pass, row_batches, steps

DELETE, INSERT, REROLE, CUT_OFF = 4, 3, 3, 3
#: Initials of the role that stood last, or none; and which role each may be followed by.
LAST = ("", "s", "u", "a")
FOLLOWED_BY = (2, 2, 3, 2)
ROLES = {"u": "user", "a": "assistant"}
#: Costs of ending the conversation: an open question is answered, a system turn begins a whole exchange.
END = (0, 2 * INSERT, INSERT, 0)
#: Turns whose edits are ranked at a time.
BLOCK_TURNS = 16_384
WHITE_SPACE = "\t\n\x0b\x0c\r "

FAULTS = ("", "blank", "duplicate", "truncated")
REPORT = ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")


@lru_cache(maxsize=1 << 16)
def least_edits(kind: int, after: tuple[float, ...]) -> tuple[tuple[float, ...], tuple[int, ...], tuple[int, ...]]:
    """Least cost, its first edit and where that leads, for each role that stood last before a turn.

    ``kind`` is the turn's role (as in LAST, 0 for any other) plus 4 times its fault; ``after`` are the
    costs behind the turn.  Places 0 to 3 lie before the turn, 4 to 7 behind it.
    """
    role, fault = kind % 4, FAULTS[kind // 4]
    extra = CUT_OFF if fault == "truncated" else 0
    own = []
    for last, follower in enumerate(FOLLOWED_BY):
        options = [(DELETE + after[last], ord("D"), 4 + last)]
        if fault not in ("blank", "duplicate"):
            options.append((REROLE + extra + after[follower], ord("R"), 4 + follower))
            if role == follower or (role, last) == (1, 0):
                options.append((extra + after[role], ord("K"), 4 + role))
        own.append(min(options))
    # nothing cheap inserts more than two turns in a row, so two rounds settle all costs
    best = own
    for _ in range(2):
        best = [min(own[last], (INSERT + best[follower][0], ord("I"), follower))
                for last, follower in enumerate(FOLLOWED_BY)]
    return tuple(zip(*best))


def edit_graph(kinds: bytes, goal: tuple[float, ...], ends: bool) -> tuple[list[float], np.ndarray, np.ndarray]:
    """Costs from the first turn on, and the letter and target of each node's least cheapest edit.

    Node ``4 * i + last`` stands before turn ``i``.  ``goal`` are the costs behind the last turn; with
    ``ends`` the conversation is over there, and missing turns are added.
    """
    n = len(kinds)
    letters, targets = np.zeros((n + 1, 4), np.int64), np.tile(np.arange(4), (n + 1, 1))
    if ends:
        letters[n], targets[n] = [0, ord("I"), ord("I"), 0], [0, 2, 3, 3]
    after, spent = goal, 0
    for i in range(n - 1, -1, -1):
        costs, letters[i], targets[i] = least_edits(kinds[i], after)
        least = min(costs)
        after, spent = tuple(c - least for c in costs), spent + least
    return [c + spent for c in after], letters.ravel(), (targets + 4 * np.arange(n + 1)[:, None]).ravel()


def rank_paths(letters: np.ndarray, targets: np.ndarray) -> tuple[np.ndarray, list[np.ndarray]]:
    """Ranks of all nodes by the whole path ahead, and where 1, 2, 4, ... edits lead."""
    rank, jumps = letters, [targets]
    while letters[jumps[-1]].any():
        jump = jumps[-1]
        rank = np.unique(rank * (rank.max() + 1) + rank[jump], return_inverse=True)[1]
        jumps.append(jump[jump])
    return rank, jumps


def spelled(start: int, letters: np.ndarray, jumps: list[np.ndarray]) -> bytes:
    """The letters of the path from ``start``, whose nodes the doubled pointers give by halves."""
    nodes = np.array([start])
    for jump in reversed(jumps):
        nodes = np.stack([nodes, jump[nodes]], axis=1).ravel()
    return letters[nodes].astype(np.uint8).tobytes().rstrip(b"\0")


def cheapest_edits(kinds: bytes, block: int = BLOCK_TURNS) -> tuple[int, str]:
    """Least cost and the first audit in ASCII order of that cost, for turns given by their kinds.

    Long conversations are solved in blocks.  Between two blocks, each role that may stand last
    keeps its cheapest audit and that audit's place among the others.
    """
    open_ends = {0: (0, 0, None)}  # role that stands last: cost, order, (audit before, letters)
    starts = range(0, len(kinds), block) or [0]
    for start in starts:
        ends = start == starts[-1]
        goals = [END] if ends else [tuple(0 if k == last else inf for k in range(4)) for last in range(4)]
        graphs = [edit_graph(kinds[start:start + block], goal, ends) for goal in goals]
        size = len(graphs[0][1])
        letters = np.concatenate([g[1] for g in graphs])
        rank, jumps = rank_paths(letters, np.concatenate([g[2] + i * size for i, g in enumerate(graphs)]))
        reached = []
        for goal, (costs, *_) in enumerate(graphs):
            cost, order, last = min((cost + costs[last], order, last) for last, (cost, order, _) in open_ends.items())
            if cost < inf:
                first = goal * size + last
                reached.append((order, int(rank[first]), goal, cost, (open_ends[last][2], spelled(first, letters, jumps))))
        reached.sort(key=lambda r: r[:2])
        open_ends = {goal: (cost, place, audit) for place, (_, _, goal, cost, audit) in enumerate(reached)}
    (cost, _, audit), = open_ends.values()
    parts = []
    while audit:
        audit, part = audit
        parts.append(part)
    return int(cost), b"".join(reversed(parts)).decode()


def _reports(batches: Iterator[pa.RecordBatch], schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    """One row for each conversation of rows that arrive sorted by conversation and turn."""

    def report(turns: Iterator[tuple]) -> tuple[list[int], str]:
        kinds, illegal, before, numbers, least, most = bytearray(), 0, None, 0, None, None
        for _, turn, initial, fault in turns:
            if fault is None:  # says only that there is such a conversation
                continue
            kinds.append((LAST.index(initial) if initial in LAST else 0) + 4 * fault)
            illegal += before is not None and before + initial not in ("su", "ua", "au")
            before = initial
            if turn is not None and turn != most:
                numbers, least, most = numbers + 1, turn if least is None else least, turn
        faults = [sum(kinds.count(4 * fault + role) for role in range(4)) for fault in (1, 2, 3)]
        cost, audit = cheapest_edits(bytes(kinds))
        return [most - least + 1 - numbers if numbers else 0, *faults, illegal, cost], audit

    rows = (row for batch in batches for row in zip(*(c.to_pylist() for c in batch.columns)))
    return row_batches(((conv_id, *report(turns)) for conv_id, turns in groupby(rows, key=lambda row: row[0])), schema)


def readable(turns: DataFrame) -> DataFrame:
    """``conv_id, turn, role, text`` with a space for each null role and text, and a hash of both."""
    role, text = (F.coalesce(F.col(c).cast("string"), F.lit(" ")) for c in ("role", "text"))
    return turns.select(F.col("conv_id").cast("bigint").alias("conv_id"), F.col("turn").cast("bigint").alias("turn"),
                        role.alias("role"), text.alias("text")).withColumn(
        "content", F.md5(F.concat(F.length("role").cast("string"), F.lit(":"), "role", "text")))


def conversation_reports(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """``conv_id, counts, audit``: what is wrong with each conversation (see REPORT) and its cheapest edits.

    Turns count in order of ``turn``, null ones first, and equal numbers by a hash of role and text.
    A turn's first fault counts: blank, a repetition of an earlier role and text, or no full stop,
    question or exclamation mark at its end.  Null roles and texts are read as one space.  Every id of
    ``conversations`` gets a row, also without turns; so does a null id.
    """
    body = F.rtrim("text", F.lit(WHITE_SPACE))
    earlier = Window.partitionBy("conv_id", "content").orderBy(F.asc_nulls_first("turn"))
    rows = readable(turns).select(
        "conv_id", "turn", "content", F.left("role", F.lit(1)).alias("initial"), (body == "").alias("blank"),
        F.right(body, F.lit(1)).isin(".", "!", "?").alias("finished"),
    ).withColumn("again", F.row_number().over(earlier) > 1)
    rows = rows.withColumn(
        "fault", F.when(F.col("blank"), 1).when(F.col("again"), 2).when(~F.col("finished"), 3).otherwise(0))
    if conversations is not None:
        rows = rows.unionByName(conversations.select(F.col("conv_id").cast("bigint").alias("conv_id")).distinct(),
                                allowMissingColumns=True)
    ordered = rows.repartition("conv_id").sortWithinPartitions(
        "conv_id", F.asc_nulls_first("turn"), "content", "again")
    return arrow_pass(ordered.select("conv_id", "turn", "initial", "fault"), _reports,
                      "conv_id bigint, counts array<bigint>, audit string")


def _repaired(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    """Each conversation's id, counts and audit, and its repaired turns as (edit, role, text).

    The row with the audit comes before the turns that it is about.
    """
    rows = (row for batch in steps(batches) for row in zip(*(c.to_pylist() for c in batch.columns)))

    def turns(audit: str, own: Iterator[tuple]) -> Iterator[tuple[str, str, str]]:
        last = 0
        for edit in audit:
            role, text = ("", "") if edit == "I" else next(own)[3:]
            if edit != "D":
                role = role if edit == "K" else ROLES[LAST[FOLLOWED_BY[last]]]
                last = LAST.index(role[0])
                yield edit, role, text

    for conv_id, own in groupby(rows, key=lambda row: row[0]):
        _, counts, audit, *_ = next(own)
        yield conv_id, counts, audit, turns(audit, own)


def _turns(batches: Iterator[pa.RecordBatch], schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    return row_batches(((conv_id, position, *turn) for conv_id, _, _, turns in _repaired(batches)
                        for position, turn in enumerate(turns)), schema)


def _digests(batches: Iterator[pa.RecordBatch], schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    def digest(turns: Iterator[tuple[str, str, str]]) -> str:
        lines = hashlib.sha256()
        for position, (_, role, text) in enumerate(turns):
            lines.update(f"{'\n' if position else ''}{role}:{text}".encode())
        return lines.hexdigest()

    return row_batches(((*report, digest(turns)) for *report, turns in _repaired(batches)), schema)


def with_audits(turns: DataFrame, reports: DataFrame) -> DataFrame:
    """The turns in order, each conversation led by its report."""
    rows = reports.unionByName(readable(turns), allowMissingColumns=True)
    return rows.repartition("conv_id").sortWithinPartitions(
        "conv_id", F.col("counts").isNull(), F.asc_nulls_first("turn"), "content",
    ).select("conv_id", "counts", "audit", "role", "text")


def repaired_turns(turns: DataFrame) -> DataFrame:
    """``conv_id, position, edit, role, text``: the turns that stay or are added, after the cheapest edits."""
    return arrow_pass(with_audits(turns, conversation_reports(turns)), _turns,
                      "conv_id bigint, position bigint, edit string, role string, text string")


def repaired_conversations(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row for each conversation: its faults, the cheapest edits, and a digest of what they leave.

    ``repaired_sha256`` is that of the repaired turns as ``role:text`` lines.  See
    :func:`conversation_reports` for the order of turns and for null values.  A conversation without
    turns has zeros, no audit and the digest of an empty text; an empty table gives an empty result.
    """
    rows = arrow_pass(with_audits(turns, conversation_reports(turns, conversations)), _digests,
                      "conv_id bigint, counts array<bigint>, audit string, repaired_sha256 string")
    return rows.select("conv_id", *[F.col("counts")[i].alias(name) for i, name in enumerate(REPORT)], "audit",
                       "repaired_sha256")
