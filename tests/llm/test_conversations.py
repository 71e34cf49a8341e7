"""Which conversations stay, against a comparison of all pairs. All chat turns here are made up."""

import random

from tripyard.llm import conversations
from tripyard.llm.conversations import longest_conversations


def by_hand(rows):
    logs = {}
    for conv, turn, role, text in set(rows):
        if conv is not None:
            logs.setdefault(conv, []).append((turn is not None, turn or 0, role is not None, role or "", text is not None, text or ""))
    logs = {conv: [t[2:] for t in sorted(turns)] for conv, turns in logs.items()}
    kept = {}
    for conv, log in logs.items():
        longer = any(len(o) > len(log) and o[: len(log)] == log for o in logs.values())
        if not longer and conv == min(c for c, o in logs.items() if o == log):
            kept[conv] = (len(log), "".join(f"<|{r}|>\n{t}<|end|>\n" for _, r, _, t in log))
    return kept


def made_up(seed):
    rng, rows = random.Random(seed), []
    for conv in range(60):
        if conv % 3 and rows:
            of = rng.randrange(conv)
            log = [r[1:] for r in rows if r[0] == of][: rng.randrange(1, 9)]
        else:
            log = []
        for _ in range(rng.randrange(0, 4)):
            log.append((len(log), rng.choice(["user", "assistant", None]), rng.choice(["hi", "why?", "", None, "x" * 5000])))
        rows += [(conv, *turn) for turn in log]
    rows += rows[::7] + [(None, 0, "user", "hi"), (3, None, "system", "be kind"), (4, 0, "user", "second first turn")]
    rng.shuffle(rows)
    return rows


def test_longest_conversations(spark, monkeypatch):
    for seed, span in ((1, 1024), (2, 2)):
        monkeypatch.setattr(conversations, "SPAN", span)
        rows = made_up(seed)
        turns = spark.createDataFrame([(*r, 1) for r in rows], "conv_id long, turn long, role string, text string, place int")
        found = {r.conv_id: (r.n_turns, r.text) for r in longest_conversations(turns).collect()}
        assert found == by_hand(rows)
    assert longest_conversations(turns.limit(0)).count() == 0


def test_null_and_text_are_not_swapped(spark):
    turns = spark.createDataFrame([(1, 0, None, "hi"), (2, 0, "hi", None)], "conv_id long, turn long, role string, text string")
    assert {r.conv_id for r in longest_conversations(turns).collect()} == {1, 2}
