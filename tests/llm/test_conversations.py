"""Conversation repair and prefix trie compared with plain Python.  All turns are made up for the tests."""

import hashlib
import random
import re
from collections import defaultdict

import pytest

from newsgrid.llm import conversation_repair, conversation_trie

SCHEMA = "conv_id long, turn long, role string, text string"


def plain_repair(codes):
    """Cost and letters by trying every edit from each turn and role sequence on."""
    known = {}

    def rest(i, last, budget):
        if (i, last, budget) in known:
            return known[i, last, budget]
        found = [(0, "")] if i == len(codes) and last in ("", "a") else []
        due = "a" if last == "u" else "u"

        def add(letter, cost, i, last, budget):
            if (more := rest(i, last, budget)) is not None:
                found.append((cost + more[0], letter + more[1]))

        if budget:
            add("I", 2, i, due, budget - 1)
        if i < len(codes):
            c = codes[i]
            add("D", 3, i + 1, last, 3)
            if c != "x":
                if c.lower() == due or (c.lower() == "s" and last == ""):
                    add("K", int(c.isupper()), i + 1, c.lower(), 3)
                add("R", 2 + int(c.isupper()), i + 1, due, 3)
        known[i, last, budget] = min(found, default=None)
        return known[i, last, budget]

    return rest(0, "", 3)


def test_auction_finds_the_first_cheapest_edits(monkeypatch):
    rng = random.Random(1)
    for stride in (1, 3, 16):
        monkeypatch.setattr(conversation_repair, "STRIDE", stride)
        conversation_repair.cheapest_edits.cache_clear()
        for _ in range(1500):
            codes = "".join(rng.choice("suaoSUAOxxuaua") for _ in range(rng.randrange(25)))
            assert conversation_repair.cheapest_edits(codes) == plain_repair(codes), codes
    conversation_repair.cheapest_edits.cache_clear()


def test_a_very_long_conversation_is_repaired():
    cost, audit = conversation_repair.cheapest_edits("ua" * 50_000 + "xU" + "uu" * 1000)
    assert audit.startswith("K" * 100_000 + "D") and cost > 1000


def expected_repair(turns, conv_id):
    rows = sorted(((t, r or "", x or "") for c, t, r, x in turns if c == conv_id), key=lambda z: (z[0] is not None, z[0] or 0, z[1], z[2]))
    faults, seen, codes = [], set(), ""
    for _, role, text in rows:
        bare = text.strip(" \t\n\r\x0b\x0c")
        fault = "b" if not bare else "d" if (role, text) in seen else "t" if bare[-1] not in ".!?" else ""
        seen.add((role, text))
        faults.append(fault)
        code = role[:1] if role[:1] in ("s", "u", "a") else "o"
        codes += "x" if fault in ("b", "d") else code.upper() if fault else code
    cost, audit = plain_repair(codes)
    lines, at, last = [], 0, ""
    for letter in audit:
        due = "assistant" if last == "u" else "user"
        if letter == "I":
            lines.append(f"{due}:")
        else:
            _, role, text = rows[at]
            at += 1
            if letter == "D":
                continue
            lines.append(f"{role if letter == 'K' else due}:{text}")
        last = lines[-1][0]
    assert re.fullmatch("(s?(ua)+)?", "".join(x[0] for x in lines))
    numbers = [t for t, _, _ in rows if t is not None]
    illegal = sum(a[1][:1] + b[1][:1] not in ("su", "ua", "au") for a, b in zip(rows, rows[1:]))
    return (conv_id, max(numbers) - min(numbers) + 1 - len(set(numbers)) if numbers else 0, *(faults.count(f) for f in "bdt"), illegal,
            cost, audit, hashlib.sha256("\n".join(lines).encode()).hexdigest())


@pytest.fixture(scope="module")
def turns():
    rng = random.Random(2)
    texts = ["Hi.", "Hi", "Good! ", "", " \n", None, "é?\t", "so. it"]
    rows = [(c, rng.choice([None, *range(9)]), rng.choice(["user", "user", "assistant", "assistant", "system", None, "tool"]), rng.choice(texts))
            for c in [None, *range(60)] for _ in range(rng.randrange(1, 12))]
    return rows + rows[:5]


def test_repair_equals_a_plain_search(spark, turns):
    rows = spark.createDataFrame(turns, SCHEMA)
    ids = spark.createDataFrame([(3,), (1000,), (1000,)], "conv_id long")
    found = conversation_repair.repair(rows.selectExpr("*", "'x' as cost", "1 as copy", "2 as audit").repartition(5), ids).collect()
    wanted = [expected_repair(turns, c) for c in {t[0] for t in turns}] + [(1000, *[0] * 6, "", hashlib.sha256().hexdigest())]
    assert sorted(map(tuple, found), key=str) == sorted(wanted, key=str)
    assert conversation_repair.repair(rows.where("false")).count() == 0


def expected_trie(turns, ids):
    order = defaultdict(list)
    for c, t, r, x in sorted(turns, key=lambda z: (z[0] or 0, z[1] is not None, z[1] or 0, z[2] or "", z[3] or "")):
        order[c].append((r or "", x or ""))
    order = {c: tuple(order[c]) for c in {*order, *ids} - {None}}
    members = defaultdict(list)
    for c in sorted(order):
        for d in range(len(order[c]) + 1):
            members[order[c][:d]].append(c)
    out = []
    for node, found in members.items():
        under = [n for n in members if n[:len(node)] == node]
        parents = {n[:-1] for n in members if n}
        out.append((found[0], len(node), members[node[:-1]][0] if node else None, len(found), sum(len(n) == len(node) + 1 for n in under),
                    sum(n not in parents for n in under), sum((len(members[n]) - 1) * len(n[-1][1]) for n in under if n),
                    hashlib.sha256(",".join(str(c) for c in found if order[c] == node).encode()).hexdigest()))
    return out


def test_trie_equals_a_plain_one(spark, turns):
    # Few different turns, so that many conversations begin alike; one is much longer.
    rng = random.Random(4)
    rows = [(c, t if t else None, rng.choice(["user", None]), rng.choice(["é", "bb", "bb", None])) for c in range(80) for t in range(rng.randrange(6))]
    rows += [(900, t, "user", "bb") for t in range(37)] + [t for t in turns if t[0] is None or t[0] < 20]
    ids = [5, 2000, None]
    found = conversation_trie.prefix_trie(spark.createDataFrame(rows, SCHEMA).selectExpr("*", "'x' as depth", "1 as name", "2 as last").repartition(5),
                                          spark.createDataFrame([(i,) for i in ids], "conv_id long")).collect()
    assert sorted(map(tuple, found), key=str) == sorted(expected_trie(rows, ids), key=str)
    assert conversation_trie.prefix_trie(spark.createDataFrame([], SCHEMA)).count() == 0
