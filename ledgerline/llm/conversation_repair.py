"""Cheapest repair of conversations whose turns are missing, repeated or misnamed.

A sound conversation is empty, or an optional system turn and then pairs of user and
assistant turns. Turns can be kept, given another role, deleted or inserted. The edits
of n turns form a lattice: n + 1 places, each in one of four states of the grammar. Two
Dijkstra searches, from the start and from the end, meet in it.

A path's cost follows from its audit, the initials of its edits. So of two equally
cheap audits between the same nodes neither begins the other, and the smaller one stays
smaller whatever comes before or after. That is why a long conversation can be cut into
pieces that tasks solve apart, for each pair of states at their borders.
"""

from __future__ import annotations

import hashlib
import os
import re
from collections.abc import Iterator
from functools import lru_cache
from heapq import heappop, heappush

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from ledgerline.session import stored

PIECE_TURNS = 200
PIECE_LENGTH = 4 << 20  # characters

#: State after a role's initial; 0 is the start, and a conversation may end in ENDS.
NEXT = {(0, "s"): 1, (0, "u"): 2, (1, "u"): 2, (2, "a"): 3, (3, "u"): 2}
STATES, ENDS = range(4), (0, 3)
#: What a new or renamed turn can be in each state.
NEW_ROLE = {0: "user", 1: "user", 2: "assistant", 3: "user"}
SOUND_PAIRS = {"su", "ua", "au"}
RENAME, DELETE, INSERT, CUT_SHORT = 3, 4, 3, 3
MUST_GO = "-"

LAST = re.compile(r"[^ \t-\r](?=[ \t-\r]*\Z)")

Path = tuple[int, str]  # cost, audit

REPORT = ("gaps long, blank long, duplicate long, truncated long, illegal long, cost long,"
          " audit string, repaired_sha256 string")
PIECE = ("conv_id {id}, place int, number long, closed boolean, " + REPORT + ", first_turn long,"
         " last_turn long, turns long, first string, last string, roles array<string>,"
         " texts array<string>, paths array<struct<start:int,stop:int,cost:long,audit:string>>")


def _edits(turn: str, state: int) -> Iterator[tuple[str, int, int]]:
    """(initial, cost, next state) of what can be done with a turn. ``turn`` is its
    role's initial, in upper case if its text is cut short, or MUST_GO."""
    yield "D", DELETE, state
    if turn == MUST_GO:
        return
    extra = CUT_SHORT if turn.isupper() else 0
    if (state, turn.lower()) in NEXT:
        yield "K", extra, NEXT[state, turn.lower()]
    yield "R", RENAME + extra, NEXT[state, NEW_ROLE[state][0]]


def _steps(turns: str, place: int, state: int) -> Iterator[tuple[int, int, int, str]]:
    """(place, state, cost, initial) of every edge that leaves a node."""
    yield place, NEXT[state, NEW_ROLE[state][0]], INSERT, "I"
    if place < len(turns):
        for initial, cost, to in _edits(turns[place], state):
            yield place + 1, to, cost, initial


def _steps_back(turns: str, place: int, state: int) -> Iterator[tuple[int, int, int, str]]:
    """The same edges for a node that they lead to."""
    for before in STATES:
        if NEXT[before, NEW_ROLE[before][0]] == state:
            yield place, before, INSERT, "I"
        if place:
            for initial, cost, to in _edits(turns[place - 1], before):
                if to == state:
                    yield place - 1, before, cost, initial


@lru_cache(maxsize=50_000)
def cheapest_repair(turns: str, start: int = 0, ends: tuple[int, ...] = ENDS) -> Path | None:
    """The least (cost, audit) that leads from ``start`` to one of ``ends``, if any.

    Nodes of equal cost leave each heap in the order of their places. Edges without a
    cost always lead to another place, so a node's label is final once it leaves. The
    searches stop when no crossing as cheap as the best one can be left.
    """
    labels: tuple[dict, dict] = {(0, start): (0, "")}, {(len(turns), end): (0, "") for end in ends}
    heaps = [[(0, 0, "", start)], sorted((0, 0, "", end) for end in ends)]
    done: tuple[set, set] = set(), set()
    best, crossings = None, []

    def cross(node: tuple[int, int]) -> None:
        nonlocal best, crossings
        if node in labels[0] and node in labels[1]:
            (one, head), (other, tail) = labels[0][node], labels[1][node]
            if best is None or one + other < best:
                best, crossings = one + other, []
            if one + other == best:
                crossings.append(head + tail)

    for end in ends:
        cross((len(turns), end))
    while heaps[0] and heaps[1] and (best is None or heaps[0][0][0] + heaps[1][0][0] <= best):
        back = heaps[1][0][0] < heaps[0][0][0]
        cost, depth, audit, state = heappop(heaps[back])
        place = len(turns) - depth if back else depth
        if (place, state) in done[back]:
            continue
        done[back].add((place, state))
        for to, reached, extra, initial in (_steps_back if back else _steps)(turns, place, state):
            label = (cost + extra, initial + audit if back else audit + initial)
            node = to, reached
            if node not in labels[back] or label < labels[back][node]:
                labels[back][node] = label
                heappush(heaps[back], (label[0], len(turns) - to if back else to, label[1], reached))
                cross(node)
    return None if best is None else (best, min(crossings))


def repaired_lines(roles: list[str], texts: list[str], audit: str, state: int = 0) -> list[str]:
    """``role:text`` of the turns that ``audit`` leaves, changes and adds."""
    lines, turns = [], zip(roles, texts)
    for edit in audit:
        role, text = (NEW_ROLE[state], "") if edit == "I" else next(turns)
        if edit == "D":
            continue
        role = NEW_ROLE[state] if edit == "R" else role
        lines.append(f"{role}:{text}")
        state = NEXT[state, role[0]]
    return lines


def _report(piece: dict, path: Path, digest: str) -> dict:
    covered = 0 if piece["turns"] == 0 else piece["last_turn"] - piece["first_turn"] + 1
    return piece | {"gaps": covered - piece["turns"], "cost": path[0], "audit": path[1],
                    "repaired_sha256": digest}


def _measured(rows: list[dict]) -> tuple[dict, str]:
    """Counts of a piece's faults, and its turns as the search reads them."""
    faults = dict.fromkeys(("blank", "duplicate", "truncated"), 0)
    letters = []
    for row in rows:
        last = LAST.search(row["text"])
        fault = ("blank" if last is None else "duplicate" if row["seen"]
                 else "truncated" if last[0] not in ".!?" else None)
        if fault:
            faults[fault] += 1
        initial = row["role"][:1] if row["role"][:1] in {"s", "u", "a"} else "x"
        letters.append(MUST_GO if fault in ("blank", "duplicate")
                       else initial.upper() if fault else initial)
    initials = [row["role"][:1] for row in rows]
    turns = sorted({row["turn"] for row in rows} - {None})
    return faults | {
        "illegal": sum(a + b not in SOUND_PAIRS for a, b in zip(initials, initials[1:])),
        "first": initials[0], "last": initials[-1], "turns": len(turns),
        "first_turn": turns[0] if turns else None, "last_turn": turns[-1] if turns else None,
    }, "".join(letters)


def _solved(rows: list[dict], number: int, whole: bool) -> dict:
    """A whole conversation's report, or a piece with its paths between all states."""
    counts, letters = _measured(rows)
    piece = counts | {"conv_id": rows[0]["conv_id"], "place": TaskContext.get().partitionId(),
                      "number": number, "closed": whole}
    roles, texts = [row["role"] for row in rows], [row["text"] for row in rows]
    if whole:
        path = cheapest_repair(letters)
        lines = "\n".join(repaired_lines(roles, texts, path[1]))
        return _report(piece, path, hashlib.sha256(lines.encode()).hexdigest())
    paths = [{"start": start, "stop": stop, "cost": path[0], "audit": path[1]}
             for start in STATES for stop in STATES
             if (path := cheapest_repair(letters, start, (stop,)))]
    return piece | {"roles": roles, "texts": texts, "paths": paths}


def _cut(batches: Iterator[pa.RecordBatch], most: int) -> Iterator[tuple[list[dict], int, bool]]:
    """Rows of one piece, its number, and whether it is surely a whole conversation.

    The first and the last conversation of a task may go on in other tasks.
    """
    rows, number, size, inside, before = [], 0, 0, False, None
    for batch in batches:
        for row in batch.to_pylist():
            other = bool(rows) and row["conv_id"] != rows[0]["conv_id"]
            if other or len(rows) == most or size > PIECE_LENGTH:
                yield rows, number, other and inside and number == 0
                inside = inside or other
                number, rows, size = 0 if other else number + 1, [], 0
            key = row["conv_id"], row["turn"], row["role"], row["text"]
            row["seen"] = row["seen"] or key == before
            before = key
            rows.append(row)
            size += len(row["text"])
    if rows:
        yield rows, number, False


def _batches(rows: Iterator[dict], schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    batch, size = [], 0
    for row in rows:
        batch.append(row)
        size += 1000 + sum(map(len, row.get("texts", ())))
        if size > PIECE_LENGTH:
            yield pa.RecordBatch.from_pylist(batch, schema)
            batch, size = [], 0
    yield pa.RecordBatch.from_pylist(batch, schema)


class _Joined:
    """A conversation put together from its pieces, in order.

    For each state it holds the cheapest path so far and the digest of what that path
    leaves. What all these audits begin with is set aside, so that they stay short.
    """

    def __init__(self, piece: dict):
        self.total = {"conv_id": piece["conv_id"], "turns": 0, "first_turn": None,
                      "last_turn": None, "last": None, "blank": 0, "duplicate": 0,
                      "truncated": 0, "illegal": 0}
        self.settled: list[str] = []
        self.paths = {0: (0, "", hashlib.sha256(), False)}

    def add(self, piece: dict) -> None:
        total = self.total
        for count in ("blank", "duplicate", "truncated", "illegal"):
            total[count] += piece[count]
        if total["last"] is not None:
            total["illegal"] += total["last"] + piece["first"] not in SOUND_PAIRS
        total["last"] = piece["last"]
        if piece["turns"]:
            total["turns"] += piece["turns"] - (total["last_turn"] == piece["first_turn"])
            if total["first_turn"] is None:
                total["first_turn"] = piece["first_turn"]
            total["last_turn"] = piece["last_turn"]
        best: dict[int, tuple] = {}
        for path in piece["paths"]:
            if path["start"] in self.paths:
                cost, audit, *_ = self.paths[path["start"]]
                label = cost + path["cost"], audit + path["audit"], path
                if path["stop"] not in best or label[:2] < best[path["stop"]][:2]:
                    best[path["stop"]] = label
        shared = len(os.path.commonprefix([audit for _, audit, _ in best.values()]))
        self.settled.append(next(iter(best.values()))[1][:shared])
        after = {}
        for state, (cost, audit, path) in best.items():
            _, _, digest, begun = self.paths[path["start"]]
            lines = repaired_lines(piece["roles"], piece["texts"], path["audit"], path["start"])
            digest = digest.copy()
            digest.update(("\n" * (begun and bool(lines)) + "\n".join(lines)).encode())
            after[state] = cost, audit[shared:], digest, begun or bool(lines)
        self.paths = after

    def report(self) -> dict:
        cost, audit, digest, _ = min((self.paths[end] for end in ENDS if end in self.paths),
                                     key=lambda path: path[:2])
        return _report(self.total, (cost, "".join(self.settled) + audit), digest.hexdigest())


def _joined(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    current = None
    for batch in batches:
        for piece in batch.to_pylist():
            if current is None or current.total["conv_id"] != piece["conv_id"]:
                if current:
                    yield current.report()
                current = _Joined(piece)
            current.add(piece)
    if current:
        yield current.report()


def seen_turns(turns: DataFrame) -> DataFrame:
    """``turns`` with ``seen``: whether an earlier turn has the same role and text. The
    first of several equal rows is told from the others later, by their order.

    Only digests are shuffled to find them; few of them repeat, and these meet the texts.
    """
    mark = F.md5(F.concat_ws(":", F.coalesce(F.col("conv_id").cast("string"), F.lit("")),
                             F.length("role"), "role", "text"))
    marked = turns.withColumn("mark", mark)
    repeated = (marked.groupBy("mark").agg(F.count("*").alias("times"),
                                           F.min(F.struct("turn"))["turn"].alias("first_seen"))
                .where("times > 1").drop("times").withColumn("repeats", F.lit(True)))
    repeated = stored(repeated, "repeated-turns")
    later = F.col("repeats").isNotNull() & ~F.col("turn").eqNullSafe(F.col("first_seen"))
    return marked.join(repeated, "mark", "left").select(*turns.columns, later.alias("seen"))


def repair_conversations(turns: DataFrame, ids: DataFrame | None = None,
                         piece_turns: int = PIECE_TURNS) -> DataFrame:
    """Faults and cheapest repair of each conversation in ``turns``.

    Turns go by ``turn`` (NULL first), then by role and text; a NULL role or text counts as
    one space. A turn is blank, or repeats an earlier one's role and text, or is truncated
    (doesn't end in ``.``, ``!`` or ``?``); the first of these counts. Blank and repeated
    turns must go. Roles are told by their initials; one that begins with none of
    ``s``, ``u`` and ``a`` fits nowhere. Rows with a NULL ``conv_id`` are one conversation.

    Returns conv_id, gaps (turn numbers missing between the first and the last), blank,
    duplicate, truncated, illegal (neighbours whose roles can't follow each other), cost,
    audit and repaired_sha256 (of the repaired ``role:text`` lines). ``ids`` (conv_id)
    names conversations to list even if no turn of theirs is left.

    Turns are dealt out by range, so a huge conversation is solved by many tasks. Only its
    digest has to be made in one, which reads a row for every ``piece_turns`` turns.
    """
    text = lambda c: F.coalesce(F.col(c).cast("string"), F.lit(" ")).alias(c)
    rows = seen_turns(turns.select("conv_id", F.col("turn").cast("long").alias("turn"),
                                   text("role"), text("text")))
    order = ["conv_id", "turn", "role", "text"]
    dealt = (rows.repartitionByRange(*order[:3], F.substring("text", 1, 64))
             .sortWithinPartitions(*order))
    piece_type = PIECE.format(id=turns.schema["conv_id"].dataType.simpleString())
    report_type = piece_type.split(", place")[0] + ", " + REPORT
    piece_schema, report_schema = (to_arrow_schema(StructType.fromDDL(ddl))
                                   for ddl in (piece_type, report_type))

    def solve(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _batches((_solved(*piece) for piece in _cut(batches, piece_turns)), piece_schema)

    def join(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _batches(_joined(batches), report_schema)

    pieces = stored(dealt.mapInArrow(solve, piece_type), "conversation-pieces")
    columns = [name.split()[0] for name in report_type.split(", ")]
    joined = (pieces.where("not closed").repartition("conv_id")
              .sortWithinPartitions("conv_id", "place", "number").mapInArrow(join, report_type))
    reports = pieces.where("closed").select(columns).union(joined.select(columns))
    if ids is None:
        return reports
    wanted = ids.select(F.col("conv_id").alias("id")).distinct()
    filled = [F.coalesce(c, F.lit(0)).alias(c) for c in columns[1:-2]]
    return (wanted.join(reports, F.col("id").eqNullSafe(F.col("conv_id")), "left")
            .select(F.col("id").alias("conv_id"), *filled,
                    F.coalesce("audit", F.lit("")).alias("audit"),
                    F.coalesce("repaired_sha256", F.sha2(F.lit(""), 256)).alias("repaired_sha256")))
