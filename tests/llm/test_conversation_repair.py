"""Conversation repair against a search over all edits.  All turns are made up for the tests."""

from __future__ import annotations

import hashlib
import heapq
import random
import re

import pytest

from ledgerline.llm import repair

SPACE = " \t\n\x0b\x0c\r"


def cheapest(roles, faults):
    """(cost, audit, repaired roles) by trying edits in order of cost, then audit."""
    todo = [(0, "", 0, ())]
    seen = set()
    while True:
        cost, audit, i, out = heapq.heappop(todo)
        initials = "".join(r[0] for r in out)
        # Only the length's parity and the start matter for what may follow.
        state = (i, initials[:1] == "s", len(out) % 2, len(out) > (initials[:1] == "s"))
        if state in seen:
            continue
        seen.add(state)
        if i == len(roles) and re.fullmatch("(s?(ua)+)?", initials):
            return cost, audit, out
        nexts = [(2, "I", i, (*out, r)) for r in ("user", "assistant")]
        if i < len(roles):
            nexts.append((3, "D", i + 1, out))
            if faults[i] not in (1, 2):
                cut = int(faults[i] == 3)
                nexts.append((cut, "K", i + 1, (*out, roles[i])))
                nexts += [(2 + cut, "R", i + 1, (*out, r)) for r in ("user", "assistant")]
        for more, letter, k, new in nexts:
            if re.fullmatch("s?(ua)*u?", "".join(r[:1] or "-" for r in new)):
                heapq.heappush(todo, (cost + more, audit + letter, k, new))


def expected(turns):
    """conv_id -> (gaps, blank, duplicate, truncated, illegal, cost, audit, digest)."""
    result = {}
    for conversation in {t[0] for t in turns}:
        own = [(t, r or " " if r is None else r, " " if x is None else x) for c, t, r, x in turns if c == conversation]
        own.sort(key=lambda t: (t[0] is not None, t[0] or 0, t[1].encode(), t[2].encode()))
        seen, faults = set(), []
        for _, role, text in own:
            end = text.strip(SPACE)[-1:]
            faults.append(1 if not end else 2 if (role, text) in seen else 3 if end not in ".!?" else 0)
            seen.add((role, text))
        numbers = [t for t, *_ in own if t is not None]
        gaps = max(numbers) - min(numbers) + 1 - len(set(numbers)) if numbers else 0
        pairs = [a[1][:1] + b[1][:1] for a, b in zip(own, own[1:], strict=False)]
        cost, audit, roles = cheapest([r for _, r, _ in own], faults)
        texts, i = [], 0
        for letter in audit:
            if letter != "D":
                texts.append("" if letter == "I" else own[i][2])
            i += letter != "I"
        digest = hashlib.sha256("\n".join(f"{r}:{t}" for r, t in zip(roles, texts, strict=True)).encode()).hexdigest()
        illegal = sum(p not in ("su", "ua", "au") for p in pairs)
        result[conversation] = (gaps, *(faults.count(k) for k in (1, 2, 3)), illegal, cost, audit, digest)
    return result


def test_alignment_is_the_cheapest_and_first(monkeypatch):
    rng = random.Random(5)
    for block in (512, 3):
        monkeypatch.setattr(repair, "BLOCK", block)
        for _ in range(600):
            n = rng.randrange(9)
            initials, faults = [rng.choice((0, 1, 1, 1, 2, 2, 2, 3)) for _ in range(n)], [rng.choice((0, 0, 0, 0, 1, 2, 3)) for _ in range(n)]
            roles = [("system", "user", "assistant", "tool")[k] for k in initials]
            cost, audit, out = cheapest(roles, faults)
            assert repair.Alignment(initials, faults).best() == (cost, audit), (roles, faults)
            places, new = repair.edits(audit)
            assert tuple(r or roles[p] for p, r in zip(places, new, strict=True)) == out


def test_long_conversation():
    rng = random.Random(6)
    roles = [("user", "assistant")[(k + (rng.random() < 0.1)) % 2] for k in range(3000)]
    faults = [rng.choice((0,) * 12 + (1, 2, 3)) for _ in roles]
    found = repair.Alignment([1 if r == "user" else 2 for r in roles], faults).best()
    assert found == cheapest(roles, faults)[:2]


@pytest.mark.parametrize("folder", ["odd", "sf0.001"])
def test_tables(spark, data_dir, folder):
    frame = spark.read.parquet(str(data_dir / folder / "conversations.parquet"))
    turns = [tuple(r) for r in frame.select("conv_id", "turn", "role", "text").collect()]
    assert {r[0]: tuple(r[1:]) for r in repair.repair_digests(frame).collect()} == expected(turns)


def test_odd_turns(spark):
    turns = [
        (1, None, None, None), (1, 0, "user", "Hi."), (1, 0, "user", "Hi."), (1, 5000, "assistant", "Yes"), (1, 9000, "", "Oh."),
        (2, 3, "system", "Be kind."), (3, None, "assistant", "\t\n"), (4, 1, "user", "Üben? "), (4, 2, "assistant", "Ja! "), (None, 1, "user", "Who?"),
        *((5, k, "user" if k % 2 else "assistant", f"Turn {k % 90}.") for k in range(3000)),
    ]
    frame = spark.createDataFrame([(*t, "x") for t in turns], "conv_id long, turn long, role string, text string, audit string").repartition(6)
    assert {r[0]: tuple(r[1:]) for r in repair.repair_digests(frame).collect()} == expected(turns)
    assert repair.repair_digests(frame.limit(0)).count() == 0
