"""Repair of conversations against a plain search.  All turns are made up for the tests."""

import hashlib
import random

import pytest

from laneway.llm import dialogues

NEXT = {"": "user", "system": "user", "user": "assistant", "assistant": "user"}


def cheapest(turns):
    """Cost, edits and lines of the best repair of [(role, text, fault)], by plain recursion from the end."""
    best = {}
    for at in range(len(turns), -1, -1):
        for inserts in (0, 1, 2):  # more insertions in a row never pay
            for last in NEXT:
                options = []
                if at == len(turns):
                    if last in ("", "assistant"):
                        options.append((0, "", ()))
                else:
                    role, text, fault = turns[at]
                    extra = 5 if fault == "truncated" else 0
                    options.append(put(best[at + 1, 2, last], 2, "D"))
                    if fault not in ("blank", "duplicate"):
                        if role == NEXT[last] or (last, role) == ("", "system"):
                            options.append(put(best[at + 1, 2, role], extra, "K", role, text))
                        options.append(put(best[at + 1, 2, NEXT[last]], extra + 1, "R", NEXT[last], text))
                if inserts:
                    options.append(put(best[at, inserts - 1, NEXT[last]], 5, "I", NEXT[last], ""))
                best[at, inserts, last] = min(options, default=(10**6, "", ()))
    return best[0, 2, ""]


def put(rest, cost, edit, *line):
    return rest[0] + cost, edit + rest[1], ((":".join(line),) if line else ()) + rest[2]


def expected(turns):
    """The whole report of one conversation by plain loops."""
    turns = sorted(((t, r or " ", " " if x is None else x) for t, r, x in turns), key=lambda row: (row[0] is not None, row))
    seen, judged = set(), []
    for _, role, text in turns:
        bare = text.strip(" \t\n\x0b\f\r")
        fault = "blank" if not bare else "duplicate" if (role, text) in seen else "truncated" if bare[-1] not in ".!?" else ""
        seen.add((role, text))
        judged.append((role, text, fault))
    cost, audit, lines = cheapest(judged)
    numbers = [t for t, _, _ in turns if t is not None]
    pairs = [a[1][0] + b[1][0] for a, b in zip(turns, turns[1:])]
    return (
        max(numbers) - min(numbers) + 1 - len(set(numbers)) if numbers else 0,
        *(sum(fault == name for _, _, fault in judged) for name in ("blank", "duplicate", "truncated")),
        sum(pair not in ("su", "ua", "au") for pair in pairs), cost, audit,
        hashlib.sha256("\n".join(lines).encode()).hexdigest(),
    )


def made_up(seed, turns):
    pick = random.Random(seed)
    roles = ["user", "assistant", "user", "assistant", "system", None, "tool"]
    texts = ["Fine.", "Why?", "and then", " \n", "", None, "Yes!\n", "one. two"]
    return [
        (pick.choice([None, k, k, k, k, k + pick.randrange(3)]), pick.choice(roles), pick.choice(texts) if pick.random() < 0.5 else f"Text {pick.random()}{pick.choice('.. ')}")
        for k in range(turns)
    ]


@pytest.mark.parametrize("chunk_bits", [dialogues.CHUNK_BITS, 2])
def test_repairs_equal_a_plain_search(spark, chunk_bits):
    talks = {k: made_up(k, k % 12 + 1) for k in range(150)} | {500: made_up(500, 200)}
    talks[600] = [(k, "user", f"never finished {k:03}") for k in range(60)]
    talks[700] = [(1, "system", "Be kind."), (2, "user", "Hello.")]
    rows = [(k, *turn, "clash") for k, turns in talks.items() for turn in turns]
    table = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, audit string")
    ids = spark.createDataFrame([(k,) for k in [*talks, 900, 900]], "conv_id long")
    found = {r.conv_id: tuple(r)[1:] for r in dialogues.repair_report(table, ids, chunk_bits).collect()}
    assert found.pop(900) == (0, 0, 0, 0, 0, 0, "", hashlib.sha256().hexdigest())
    assert found == {k: expected(turns) for k, turns in talks.items()}


def test_no_turns(spark):
    none = spark.createDataFrame([], "conv_id long, turn long, role string, text string")
    assert dialogues.repair_report(none, none).count() == 0


def test_speculative_runs_cover_what_may_follow():
    for seed in range(20):
        pick = random.Random(seed)
        turns = "".join(pick.choice(dialogues.SOUND + dialogues.CUT + dialogues.GONE) for _ in range(12))
        whole, split = dialogues.speculate(turns), pick.randrange(12)
        left, right = dialogues.speculate(turns[:split]), dialogues.speculate(turns[split:])
        for after, (before, exits) in enumerate(whole):
            between, leads = right[after]
            assert left[between][0] == before
            assert exits == "".join(leads[dialogues.ROLES.index(last)] for last in left[between][1])
