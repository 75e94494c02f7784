"""Repairs conversations whose turns were lost, repeated, cut or given to the wrong role.

A repair is a cheapest path through a lattice: one step per turn (keep, give
another role, delete) or an inserted turn, until roles alternate from user to
assistant after an optional system turn.  The auction algorithm finds it: a path
grows along arcs whose cost equals the difference of its nodes' prices and
shrinks where none does, which raises a price.  Prices end as the cost that is
left, so cheapest paths are those along such tight arcs, and the first of them
in the order of their letters is taken.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from newsgrid.llm.text import stored

#: States of the repaired conversation: empty, after system, after user (an assistant turn must follow), after assistant.
EMPTY, SYSTEM, USER, ASSISTANT = range(4)
#: The state after one more turn with the role that is due.
AFTER = (USER, USER, ASSISTANT, USER)
#: What it costs to finish from each state when no turn is left, by inserting turns.
AT_END = (0, 4, 2, 0)
REROLE, DELETE, INSERT, CUT_SHORT = 2, 3, 2, 1
#: Turns whose prices converge together; the auction takes them from the last to the first.
STRIDE = 16
FOUND = "gaps long, blank long, duplicate long, truncated long, illegal long, cost long"


def _arcs(code: str) -> list[list[tuple[str, int, int]]]:
    """Arcs from each state at a turn as ``(letter, cost, nodes ahead)``, by letter.

    ``code`` is the initial of the turn's role, in upper case if its text is cut
    short, ``x`` for a turn that has to go and ``$`` behind the last turn.
    """
    found = []
    for state in range(4):
        arcs = [("I", INSERT, AFTER[state] - state)]
        if code != "$":
            arcs.insert(0, ("D", DELETE, 4))
        if code not in "x$":
            extra = CUT_SHORT if code.isupper() else 0
            due = "a" if state == USER else "u"
            if code.lower() == due:
                arcs.append(("K", extra, 4 + AFTER[state] - state))
            elif code.lower() == "s" and state == EMPTY:
                arcs.append(("K", extra, 4 + SYSTEM))
            arcs.append(("R", REROLE + extra, 4 + AFTER[state] - state))
        found.append(arcs)
    return found


ARCS = {code: _arcs(code) for code in "suaoSUAOx$"}


@lru_cache(maxsize=100_000)
def cheapest_edits(codes: str) -> tuple[int, str]:
    """Cost and letters of the cheapest edits of turns given as for ``_arcs``; of equal ones the first by ASCII."""
    n = len(codes)
    codes += "$"
    price, settled = [0] * (4 * n) + list(AT_END), bytearray(4 * n) + b"\1" * 4
    for first in range((n - 1) // STRIDE * STRIDE, -1, -STRIDE):
        end = min(first + STRIDE, n)
        # No node costs less than the cheapest one behind it, so prices may start there.
        price[4 * first:4 * end] = [min(price[4 * end:4 * end + 4])] * (4 * (end - first))
        for origin in range(4 * first, 4 * first + (4 if first else 1)):
            path = [origin]
            while not settled[path[-1]]:
                node = path[-1]
                least, ahead = min((cost + price[node + step], step) for _, cost, step in ARCS[codes[node >> 2]][node & 3])
                if least == price[node]:
                    path.append(node + ahead)
                else:
                    price[node] = least
                    if len(path) > 1:
                        path.pop()
            for node in path:
                settled[node] = 1
    letters, dead = [], set()
    trail = [0]
    while trail[-1] < 4 * n or AT_END[trail[-1] & 3]:
        node = trail[-1]
        for letter, cost, step in ARCS[codes[node >> 2]][node & 3]:
            if price[node] == cost + price[node + step] and node + step not in dead:
                letters.append(letter)
                trail.append(node + step)
                break
        else:
            # Tight arcs may also lead to nodes whose prices have not converged.
            dead.add(trail.pop())
            letters.pop()
    return price[0], "".join(letters)


def _plan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Faults and edits of each conversation, whose turns arrive in order."""
    names = ["conv_id", *(x.split()[0] for x in FOUND.split(", ")), "audit"]
    rows, counts, codes, turns, illegal, current, before = [], {}, [], None, 0, None, ""

    def finish() -> None:
        cost, audit = cheapest_edits("".join(codes))
        gaps = turns[1] - turns[0] + 1 - turns[2] if turns else 0
        rows.append((current[0], gaps, *(counts.get(f, 0) for f in "bdt"), illegal, cost, audit))

    for batch in batches:
        kind = batch.schema.field("conv_id").type
        for conv_id, turn, role, fault in zip(*(batch.column(c).to_pylist() for c in ("conv_id", "turn", "role", "fault"))):
            if current != (conv_id,):
                if current:
                    finish()
                current, counts, codes, turns, illegal, before = (conv_id,), {}, [], None, 0, None
            if before is not None and before + role not in ("su", "ua", "au"):
                illegal += 1
            before = role
            counts[fault] = counts.get(fault, 0) + 1
            code = role if role in ("s", "u", "a") else "o"
            codes.append("x" if fault in ("b", "d") else code.upper() if fault == "t" else code)
            if turn is not None:
                turns = (turns[0], turn, turns[2] + (turn != turns[1])) if turns else (turn, turn, 1)
        if len(rows) > 5000:
            yield pa.RecordBatch.from_arrays([pa.array(c, kind if i == 0 else None) for i, c in enumerate(zip(*rows))], names)
            rows = []
    if current:
        finish()
        yield pa.RecordBatch.from_arrays([pa.array(c, kind if i == 0 else None) for i, c in enumerate(zip(*rows))], names)


def _apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Digest of each repaired conversation; a row with its edits comes before its turns, which pass by one at a time."""
    current, left, state, digest, rows = None, None, EMPTY, None, []

    def put(role: str, text: str) -> None:
        digest.update((("" if state == EMPTY else "\n") + f"{role}:{text}").encode())

    def insert() -> str:
        """Writes inserted turns up to the next turn's edit, which it returns."""
        nonlocal state
        for letter in left:
            if letter != "I":
                return letter
            put("assistant" if state == USER else "user", "")
            state = AFTER[state]
        return ""

    for batch in batches:
        kind = batch.schema.field("conv_id").type
        for conv_id, audit, role, text in zip(*(batch.column(c).to_pylist() for c in ("conv_id", "audit", "role", "text"))):
            if audit is not None:
                if current:
                    insert()
                    rows.append((current[0], digest.hexdigest()))
                current, left, state, digest = (conv_id,), iter(audit), EMPTY, hashlib.sha256()
                continue
            letter = insert()
            if letter == "K":
                put(role, text)
                state = SYSTEM if role[0] == "s" else AFTER[state]
            elif letter == "R":
                put("assistant" if state == USER else "user", text)
                state = AFTER[state]
        yield pa.RecordBatch.from_arrays([pa.array([r[0] for r in rows], kind), pa.array([r[1] for r in rows], pa.string())], ["conv_id", "repaired_sha256"])
        rows = []
    if current:
        insert()
        yield pa.RecordBatch.from_arrays([pa.array([current[0]], kind), pa.array([digest.hexdigest()])], ["conv_id", "repaired_sha256"])


def repair(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """Faults and cheapest repair of each conversation of ``conv_id, turn, role, text``.

    Returns ``conv_id``; ``gaps``, the turn numbers missing between the first and
    last one; ``blank``, ``duplicate`` and ``truncated`` turns, each counted under
    its first fault; ``illegal`` pairs of neighbouring roles; ``cost`` and
    ``audit``, the edits (Keep, Rerole, Delete, Insert) by their initials; and
    ``repaired_sha256`` of the repaired lines ``role:text``.

    Turns follow each other by number, null first, then by role and text.  Null
    roles and texts are empty, a null ``conv_id`` is a conversation like any
    other, and further columns are not read.  ``conversations`` may name more
    ids; those without turns get zeros, no edits and the digest of nothing.

    A digest needs all turns in order, so one task reads each conversation, but
    only row by row: it keeps no text, just a letter for each turn.
    """
    order = [F.col("turn").asc_nulls_first(), F.col("role"), F.col("text")]
    rows = turns.select("conv_id", "turn", *(F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("role", "text")))
    copy = F.row_number().over(Window.partitionBy("conv_id", "role", "text").orderBy(F.col("turn").asc_nulls_first()))
    fault = (F.when(~F.col("text").rlike(r"[^ \x09-\x0D]"), "b").when(F.col("copy") > 1, "d")
              .when(F.col("text").rlike(r"[^ \x09-\x0D.!?][ \x09-\x0D]*\z"), "t").otherwise(""))
    kind = turns.schema["conv_id"].dataType.simpleString()
    plans = stored(rows.repartition("conv_id").withColumn("copy", copy).sortWithinPartitions("conv_id", *order, "copy")
                       .select("conv_id", "turn", F.substring("role", 1, 1).alias("role"), fault.alias("fault"))
                       .mapInArrow(_plan, f"conv_id {kind}, {FOUND}, audit string"), "repairs")
    lines = plans.select("conv_id", "audit").unionByName(rows, allowMissingColumns=True)
    digests = (lines.repartition("conv_id").sortWithinPartitions("conv_id", F.col("audit").isNull(), *order)
                    .select("conv_id", "audit", "role", "text").mapInArrow(_apply, f"conv_id {kind}, repaired_sha256 string"))
    ids = plans.select("conv_id") if conversations is None else conversations.select("conv_id").union(plans.select("conv_id")).distinct()
    found = ids.alias("i")
    for table, name in ((plans, "p"), (digests, "d")):
        found = found.join(table.alias(name), F.col("i.conv_id").eqNullSafe(F.col(f"{name}.conv_id")), "left")
    measures = [x.split()[0] for x in FOUND.split(", ")]
    return found.select("i.conv_id", *(F.coalesce(F.col(c), F.lit(0).cast("long")).alias(c) for c in measures),
                        F.coalesce("audit", F.lit("")).alias("audit"),
                        F.coalesce("repaired_sha256", F.sha2(F.lit(b""), 256)).alias("repaired_sha256"))
