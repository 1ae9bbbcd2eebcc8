"""Repair the structure of conversations: a system turn or none, then user and assistant in turn.

Turns are aligned with the role pattern by edit distance.  All feasible lengths of the pattern
share one table, since shorter ones are endings of longer ones.  A quick repair gives an upper
bound for the cost, and only cells within the band that this leaves are computed.  Among the
cheapest repairs the one whose audit string comes first is taken, whatever its length.

Audit letters: D deletes a turn, I inserts an empty one, K keeps a turn and R gives it another role.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerline.llm.common import stored, with_running_totals

DELETE, INSERT, REROLE, CUT = 3, 2, 2, 1
#: First letters of roles, and what can be wrong with a turn; a turn's code joins one of each.
INITIALS, FAULTS = "sua", ("", "blank", "duplicate", "truncated")
ROLES = ("user", "assistant")
#: ASCII white space, which doesn't count as text.
SPACE = " \t\n\x0b\x0c\r"
#: Rows of the table that are held at once; others are worked out again from every such row.
BLOCK = 512
FAR = 1 << 29


class Alignment:
    """Costs of aligning the turns from each place on with the last ``r`` roles of the pattern."""

    def __init__(self, initials: list[int], faults: list[int]):
        self.initials = initials
        self.extra = [CUT if f == 3 else 0 for f in faults]
        self.forced = [f in (1, 2) for f in faults]
        self.turns = len(faults)
        # Turns from each place on that may stay: the middle of the band.
        self.middle = np.cumsum([0, *(not f for f in self.forced[::-1])])[::-1].tolist()
        self.width = self._edits()
        self.saved = {self.turns: self._last()}
        # Cheapest ways on while a system turn is still to come.
        self.pending = [FAR] * (self.turns + 1)
        row = self.saved[self.turns]
        for i in range(self.turns - 1, -1, -1):
            if initials[i] == 0 and not self.forced[i]:
                self.pending[i] = self.extra[i] + int(row[self._even(i + 1, 2)].min(initial=FAR))
            self.pending[i] = min(self.pending[i], DELETE + self.pending[i + 1])
            row = self._before(i, row)
            if i % BLOCK == 0:
                self.saved[i] = row

    def _edits(self) -> int:
        """Inserts and new roles of a quick repair; the cheapest one leaves the middle no further than that."""
        edits, expected, first = 0, 1, True
        for own, forced in zip(self.initials, self.forced, strict=True):
            if forced:
                continue
            if own in (1, 2):
                edits += own != expected
                expected = 3 - own
            elif own != 0 or not first:
                edits += 1
                expected = 3 - expected
            first = False
        return edits + 2

    def _lengths(self, i: int) -> np.ndarray:
        """Numbers of roles to come in the cells of row ``i``."""
        return np.arange(2 * self.width + 1) + self.middle[i] - self.width

    def _even(self, i: int, least: int) -> np.ndarray:
        lengths = self._lengths(i)
        return (lengths % 2 == 0) & (lengths >= least)

    def _last(self) -> np.ndarray:
        lengths = self._lengths(self.turns)
        return np.where(lengths >= 0, INSERT * lengths, FAR)

    def _before(self, i: int, row: np.ndarray) -> np.ndarray:
        """Row ``i`` from the one after it."""
        if self.forced[i]:
            best = row + DELETE
        else:
            lengths = self._lengths(i)
            # With an even number of roles to come, the next is a user's.
            fits = np.where(lengths % 2 == 0, 1, 2) == self.initials[i]
            best = row + np.where(fits, 0, REROLE) + self.extra[i]
            best[:-1] = np.minimum(best[:-1], row[1:] + DELETE)
        steps = INSERT * np.arange(len(row))
        return np.minimum(steps + np.minimum.accumulate(best - steps), FAR)

    def _rows(self, start: int) -> dict[int, np.ndarray]:
        """Rows ``start`` to ``start + BLOCK``."""
        end = min(start + BLOCK, self.turns)
        rows = {end: self.saved[end]}
        for i in range(end - 1, start - 1, -1):
            rows[i] = self._before(i, rows[i + 1])
        return rows

    def best(self) -> tuple[int, str]:
        """The least cost, and the first of its audits in ASCII order."""
        rows = self._rows(0)

        def cost(i: int, r: int) -> int:
            place = r - self.middle[i] + self.width
            return int(rows[i][place]) if 0 <= place <= 2 * self.width else FAR

        left = total = min(int(rows[0][self._even(0, 0)].min(initial=FAR)), self.pending[0])
        # All ways that share the audit so far have used the same turns and cost the same.
        live = self._lengths(0)[self._even(0, 0) & (rows[0] == total)].tolist()
        waits, i, audit = self.pending[0] == total, 0, []
        while i < self.turns or live != [0]:
            if i < self.turns:
                own, keep = self.initials[i], left - self.extra[i]
                gone = [r for r in live if cost(i + 1, r) == left - DELETE]
                still = waits and self.pending[i + 1] == left - DELETE
            if i < self.turns and (gone or still):
                letter, live, waits, left = "D", gone, still, left - DELETE
            elif more := [r - 1 for r in live if r and cost(i, r - 1) == left - INSERT]:
                letter, live, waits, left = "I", more, False, left - INSERT
            else:
                kept = [r - 1 for r in live if r and own == 1 + r % 2 and cost(i + 1, r - 1) == keep]
                if waits and own == 0 and not self.forced[i]:
                    kept += self._lengths(i + 1)[self._even(i + 1, 2) & (rows[i + 1] == keep)].tolist()
                if kept and not self.forced[i]:
                    letter, live, left = "K", kept, keep
                else:
                    left = keep - REROLE
                    letter, live = "R", [r - 1 for r in live if r and own != 1 + r % 2 and cost(i + 1, r - 1) == left]
                waits = False
            audit.append(letter)
            if letter != "I":
                i += 1
                if i % BLOCK == 0 and i < self.turns:
                    rows = self._rows(i)
        return total, "".join(audit)


@lru_cache(50_000)
def audit_of(codes: str) -> tuple[int, str]:
    """Cost and audit of a conversation from its turns' codes."""
    places = [ord(c) - 65 for c in codes]
    return Alignment([p // 4 for p in places], [p % 4 for p in places]).best()


def edits(audit: str) -> tuple[list[int | None], list[str | None]]:
    """For each repaired turn the place it comes from, if any, and its new role, if it gets one."""
    places, roles, i = [], [], 0
    left = sum(letter != "D" for letter in audit)
    for letter in audit:
        if letter != "D":
            places.append(None if letter == "I" else i)
            roles.append(None if letter == "K" else ROLES[left % 2])
            left -= 1
        i += letter != "I"
    return places, roles


def turn_codes(role: Column, text: Column, repeated: Column) -> Column:
    """A letter for each turn: its role's initial and its first fault."""
    end = F.substring(F.rtrim(text, F.lit(SPACE)), -1, 1)
    fault = F.when(end == "", 1).when(repeated, 2).when(~end.isin(".", "!", "?"), 3).otherwise(0)
    initial = F.substring(role, 1, 1)
    known = F.when(initial != "", F.instr(F.lit(INITIALS), initial)).otherwise(0)
    return F.char(F.lit(65) + 4 * F.when(known > 0, known - 1).otherwise(len(INITIALS)) + fault)


def _joined(parts: Column) -> Column:
    """The texts of (place, text) structs as one, in order of place."""
    return F.array_join(F.transform(F.array_sort(parts), lambda p: p["text"]), "")


def numbered_turns(turns: DataFrame) -> DataFrame:
    """Turns with their ``position`` in the conversation, by turn (nulls first), role and text.

    Long conversations are numbered in chunks of turns, so none is gathered in one task.
    """
    blank = lambda name: F.coalesce(name, F.lit(" ")).alias(name)
    rows = turns.select(
        F.struct("conv_id").alias("conversation"), F.col("turn").cast("long").alias("turn"), blank("role"), blank("text"),
        F.coalesce(F.floor(F.col("turn") / 1024), F.lit(-(1 << 62))).alias("chunk"),
    )
    return stored(with_running_totals(rows, ["conversation"], "chunk", ["turn", "role", "text"], {}, "position"), "turns")


def audited(numbered: DataFrame) -> DataFrame:
    """One row a conversation: its faults, the cost of its repair, and the audit; a turn takes one letter here."""
    same = [F.col("conversation"), F.col("role"), F.sha2("text", 256).alias("digest")]
    firsts = numbered.groupBy(*same).agg(F.min("position").alias("position")).select("conversation", "position", F.lit(False).alias("again"))
    coded = numbered.join(firsts, ["conversation", "position"], "left").select(
        "conversation", "chunk", "position", "turn",
        turn_codes(F.col("role"), F.col("text"), F.coalesce("again", F.lit(True))).alias("text"),
    )
    chunks = coded.groupBy("conversation", "chunk").agg(
        _joined(F.collect_list(F.struct("position", "text"))).alias("text"),
        F.max("turn").alias("last"), F.min("turn").alias("first"), F.size(F.collect_set("turn")).alias("turns"),
    )
    whole = chunks.groupBy("conversation").agg(
        _joined(F.collect_list(F.struct("chunk", "text"))).alias("codes"),
        F.coalesce(F.max("last") - F.min("first") + 1 - F.sum("turns"), F.lit(0)).alias("gaps"),
    )

    @F.arrow_udf("struct<blank: long, duplicate: long, truncated: long, illegal: long, cost: long, audit: string>")
    def audit(codes: pa.Array) -> pa.Array:
        rows = []
        for line in codes.to_pylist():
            places = np.frombuffer(line.encode(), np.uint8) - 65
            faults, initials = np.bincount(places % 4, minlength=4).tolist(), places // 4
            # Right neighbours are system and user, user and assistant, assistant and user.
            right = np.isin(initials[:-1] * 4 + initials[1:], (1, 4 + 2, 8 + 1))
            rows.append(dict(zip(FAULTS[1:], faults[1:], strict=True)) | {"illegal": int((~right).sum())})
            rows[-1]["cost"], rows[-1]["audit"] = audit_of(line)
        return pa.array(rows, pa.struct([*((k, pa.int64()) for k in (*FAULTS[1:], "illegal", "cost")), ("audit", pa.string())]))

    return stored(whole.select("conversation", "gaps", audit("codes").alias("found")).select("conversation", "gaps", "found.*"), "audits")


def repaired_turns(numbered: DataFrame, audits: DataFrame) -> DataFrame:
    """The repaired conversations: (conversation, place, role, text), in order of ``place``."""

    @F.arrow_udf("array<struct<position: long, role: string>>")
    def plan(audits: pa.Array) -> pa.Array:
        rows = [[{"position": p, "role": r} for p, r in zip(*edits(a), strict=True)] for a in audits.to_pylist()]
        return pa.array(rows, pa.list_(pa.struct([("position", pa.int64()), ("role", pa.string())])))

    planned = audits.select("conversation", F.posexplode(plan("audit")).alias("place", "new"))
    wanted = planned.select("conversation", "place", F.col("new.role").alias("new_role"), F.col("new.position").alias("position"))
    return wanted.join(numbered.select("conversation", "position", "role", "text"), ["conversation", "position"], "left").select(
        "conversation", "place", F.coalesce("new_role", "role").alias("role"), F.coalesce("text", F.lit("")).alias("text")
    )


def repair_conversations(turns: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Audit and repair (conv_id, turn, role, text) rows; returns one row a conversation, and the repaired turns.

    The first has conv_id, gaps (turn numbers missing between the first and the last), the turns
    that are blank, duplicate or truncated, illegal (neighbours whose roles don't follow), cost and
    audit.  The second has conv_id, place (from 0), role and text.

    Null roles and texts count as one space, and null turns come first.  Turns with the same number
    are ordered by role and text; a repeated row is a duplicate.  An empty role has no initial and
    can't be kept.  Rows without conv_id make one conversation.  Other columns are left out, and an
    empty table gives empty results.  A conversation's audit has a letter for each turn and is worked
    out in one task; its texts never are.
    """
    numbered = numbered_turns(turns)
    audits = audited(numbered)
    return audits.select("conversation.*", *audits.columns[1:]), repaired_turns(numbered, audits).select("conversation.*", "place", "role", "text")


def conversation_hashes(repaired: DataFrame) -> DataFrame:
    """SHA-256 of each conversation's ``role:text`` lines; texts pass through a task one by one."""

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        now, state = None, None

        def done() -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array([now], pa.int64()), pa.array([state.hexdigest()])], ["conv_id", "sha256"])

        for batch in batches:
            for conversation, line in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
                if state is not None and conversation == now:
                    state.update(b"\n" + line)
                    continue
                if state is not None:
                    yield done()
                now, state = conversation, hashlib.sha256(line)
        if state is not None:
            yield done()

    lines = repaired.repartition("conv_id").sortWithinPartitions("conv_id", "place")
    return lines.select(F.col("conv_id").cast("long"), F.concat("role", F.lit(":"), "text").cast("binary")).mapInArrow(digest, "conv_id long, sha256 string")


def repair_digests(turns: DataFrame) -> DataFrame:
    """Audits of all conversations, each with the SHA-256 of its repaired turns."""
    audits, repaired = repair_conversations(turns)
    hashes = conversation_hashes(repaired).withColumnRenamed("conv_id", "_id")
    return audits.join(hashes, F.col("conv_id").eqNullSafe(F.col("_id")), "left").select(
        *audits.columns, F.coalesce("sha256", F.sha2(F.lit(""), 256)).alias("repaired_sha256")
    )
