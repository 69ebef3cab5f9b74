"""Conversation repair against a search through all edits, on chat turns made up for the tests."""

from __future__ import annotations

import hashlib
import itertools
import random

from basketlane.llm import chat_repair

FULL = {"s": "system", "u": "user", "a": "assistant"}


def faults(turns):
    seen, out = set(), []
    for turn in turns:
        end = turn[1].strip(" \t\n\v\f\r")[-1:]
        out.append("blank" if not end else "duplicate" if turn in seen else "truncated" if end not in ".!?" else "")
        seen.add(turn)
    return out


def left_by(turns, audit):
    """The turns that an audit leaves, or None if their roles don't make a good conversation."""
    source = iter(turns)
    left = []
    for edit in audit:
        turn = ("", "") if edit == "I" else next(source)
        if edit != "D":
            left.append((edit, turn))
    system = bool(left) and left[0][0] == "K" and left[0][1][0][:1] == "s"
    if (len(left) - system) % 2 or (system and len(left) == 1):
        return None
    out = []
    for i, (edit, (role, text)) in enumerate(left):
        due = "s" if system and not i else "ua"[(i - system) % 2]
        if edit == "K" and role[:1] != due:
            return None
        out.append(f"{role if edit == 'K' else FULL[due]}:{text}")
    return out


def cheapest(turns):
    """The least (cost, audit) over all edits with up to two insertions in each gap."""
    best = None
    found = faults(turns)
    for gaps in itertools.product(range(3), repeat=len(turns) + 1):
        for edits in itertools.product("KRD", repeat=len(turns)):
            if any(f in ("blank", "duplicate") and e != "D" for f, e in zip(found, edits, strict=True)):
                continue
            audit = "I" * gaps[0] + "".join(e + "I" * n for e, n in zip(edits, gaps[1:], strict=True))
            cost = sum({"K": 0, "R": 2, "D": 3, "I": 2}[e] for e in audit)
            cost += sum(f == "truncated" and e != "D" for f, e in zip(found, edits, strict=True))
            if (best is None or (cost, audit) < best[:2]) and (left := left_by(turns, audit)) is not None:
                best = (cost, audit, left)
    return best


def repaired(spark, conversations):
    rows = [(c, t, role, text, "x") for c, turns in enumerate(conversations) for t, (role, text) in enumerate(turns)]
    repair = chat_repair.repair(spark.createDataFrame(rows, "conv_id long, turn int, role string, text string, place string"))
    digests = {r["conv_id"]: r["repaired_sha256"] for r in chat_repair.digests(repair.turns).collect()}
    return {r["conv_id"]: (r, digests.get(r["conv_id"], hashlib.sha256(b"").hexdigest())) for r in repair.summary.collect()}


def test_repairs_equal_a_search_through_all_edits(spark):
    rng = random.Random(8)
    roles, texts = ["system", "user", "assistant", "tool"], ["Yes.", "No!", "Why?", "and then", " ", ""]
    conversations = [[(rng.choice(roles), rng.choice(texts)) for _ in range(rng.randint(1, 4))] for _ in range(60)]
    got = repaired(spark, conversations)
    for c, turns in enumerate(conversations):
        cost, audit, left = cheapest(turns)
        row, digest = got[c]
        assert (row["cost"], row["audit"]) == (cost, audit), turns
        assert digest == hashlib.sha256("\n".join(left).encode()).hexdigest(), turns
        assert [row[f] for f in ("blank", "duplicate", "truncated")] == [faults(turns).count(f) for f in ("blank", "duplicate", "truncated")]


def test_long_conversation_is_parsed_in_stretches(spark, monkeypatch):
    turns = [("user" if i % 2 == 0 else "assistant", f"Turn {i}.") for i in range(300)]
    del turns[101]
    whole = repaired(spark, [turns])[0]
    monkeypatch.setattr(chat_repair, "STRETCH", 16)
    assert repaired(spark, [turns])[0] == whole
    assert (whole[0]["cost"], whole[0]["illegal"], whole[0]["audit"].count("I")) == (2, 1, 1)


def test_odd_turns(spark):
    schema = "conv_id long, turn int, role string, text string"
    rows = [(None, None, None, None), (None, 4, "user", "Hi."), (1, 2, "user", "Hi."), (1, 2, "user", "Hi."), (1, 5, "assistant", "Ho.")]
    repair = chat_repair.repair(spark.createDataFrame(rows, schema))
    got = {r["conv_id"]: tuple(r)[1:] for r in repair.summary.collect()}
    assert got == {None: (0, 1, 0, 0, 1, 5, "DKI"), 1: (2, 0, 1, 0, 1, 3, "KDK")}
    left = sorted((r["conv_id"] or 0, r["position"], r["edit"], r["role"], r["text"]) for r in repair.turns.collect())
    assert left == [(0, 0, "K", "user", "Hi."), (0, 1, "I", "assistant", ""), (1, 0, "K", "user", "Hi."), (1, 1, "K", "assistant", "Ho.")]
    empty = chat_repair.repair(spark.createDataFrame([], schema))
    assert empty.summary.count() == 0 and chat_repair.digests(empty.turns).count() == 0
