"""Repairs of conversations made up for the tests, against an exhaustive search and across tasks."""

from __future__ import annotations

import re
from itertools import product

import numpy as np

from shoplens.llm import chat

SCHEMA = "conv_id long, turn long, role string, text string"
LEGAL = re.compile(r"s?(ua)*u?")


def cost_of(roles: list[int], states: list[int]) -> float:
    return sum(chat.COST[r, a, b] for r, a, b in zip(roles, [0, *states], states, strict=False))


def test_solution_is_the_cheapest(rng):
    for _ in range(60):
        roles = [rng.randrange(4) for _ in range(5)]
        best = min(cost_of(roles, list(s)) for s in product(range(1, 4), repeat=5))
        assert cost_of(roles, chat.solve(roles)) == best == chat.transfer(roles)[0].min()


def messages(rendered: str) -> list[tuple[str, str]]:
    found = re.findall(r"<\|im_start\|>(\w+)\n(.*?)<\|im_end\|>\n", rendered, re.DOTALL)
    assert "".join(f"<|im_start|>{r}\n{t}<|im_end|>\n" for r, t in found) == rendered
    return found


def test_chats_are_legal_and_whole(spark, rng):
    rows = []
    for conv in range(30):
        rows += [(conv, t, rng.choice(["system", "user", "User ", "assistant", "bot", None]), rng.choice([None, "", f"t{conv}-{t}"])) for t in range(rng.randrange(1, 9))]
    rows += [(99, t, rng.choice(["user", "assistant", "assistant"]), f"long {t}") for t in range(900)]  # spans several tasks
    rows += [(None, 1, "user", "a"), (None, None, "user", "a"), (None, 1, "user", "a")]
    found = chat.repair_chats(spark.createDataFrame(rows, SCHEMA)).orderBy("piece").collect()
    assert len(found) == len(rows)
    by_chat: dict = {}
    for r in found:
        by_chat.setdefault(r.conv_id, []).append(r)
    for conv, pieces in by_chat.items():
        chat_messages = messages("".join(p.rendered for p in pieces))
        assert LEGAL.fullmatch("".join(r[0] for r, _ in chat_messages))
        texts = [t for c, _, _, t in rows if c == conv and t]
        assert sorted(w for _, t in chat_messages for w in t.split("\n") if w) == sorted(texts)
    roles = chat._codes([r for c, t, r, _ in rows if c == 99])
    assert np.isclose(sum(p.cost for p in by_chat[99]), chat.transfer(roles)[0].min())


def test_legal_chats_stay(spark):
    rows = [(1, 0, "system", "s"), (1, 1, "user", "u"), (1, 2, "assistant", "a"), (2, 0, "user", "u")]
    found = chat.repair_chats(spark.createDataFrame(rows, SCHEMA)).collect()
    assert {r.action for r in found} == {"keep"} and sum(r.cost for r in found) == 0
    assert chat.repair_chats(spark.createDataFrame([], SCHEMA)).collect() == []
