"""Packed pieces against the public tokenizer, and windows against an exhaustive search."""

from __future__ import annotations

import os
from collections import defaultdict

import numpy as np
from tokenizers import Tokenizer

from shoplens.llm import packing
from tests.llm.conftest import ODD_TEXTS, documents, sentence


def test_pieces_hold_every_id_once(spark, rng, monkeypatch):
    texts = [*ODD_TEXTS, *(". ".join(sentence(rng, rng.randrange(1, 40)) for _ in range(rng.randrange(1, 60))) for _ in range(40)), "x" * 3000, "é\u00a0\u2003ß 漢字🙂" * 50]
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    tokenizer.encode_special_tokens = True
    rows = packing.pack(documents(spark, texts).coalesce(2)).collect()
    pieces, sequences = defaultdict(list), defaultdict(list)
    for r in rows:
        ids = np.frombuffer(r.ids, "<u4").tolist()
        assert len(ids) == r.length > 0
        pieces[r.doc_id].append((r.start, ids, r.doc_tokens))
        sequences[r.sequence_id].append((r.offset, r.length))
    for i, text in enumerate(texts):
        want = [*tokenizer.encode(text or "", add_special_tokens=False).ids, packing.END]
        assert [t for _, ids, _ in sorted(pieces[i]) for t in ids] == want
        assert {n for *_, n in pieces[i]} == {len(want)}
        assert [s for s, *_ in sorted(pieces[i])] == np.cumsum([0, *(len(ids) for _, ids, _ in sorted(pieces[i])[:-1])]).tolist()
    for parts in sequences.values():
        assert [o for o, _ in sorted(parts)] == np.cumsum([0, *(n for _, n in sorted(parts)[:-1])]).tolist()
        assert sum(n for _, n in parts) <= packing.SEQUENCE
    assert packing.pack(documents(spark, [])).collect() == []


def test_long_white_space():
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    public, own = Tokenizer.from_file(path), packing.Tokenizer(packing.read_vocabulary(path))
    spaces = [" " * 5_000_000, "\n" * 1_200_000, " \n\t\u00a0\u3000" * 300_000, " " * 1000, "\n" * 999, "\x1c" * 2000]
    for text in [*(f"a b{s}c  d{s}\nx" for s in spaces[2:]), *(f"a{s}b" for s in spaces[:2]), *(f"{s}'s{s}" for s in spaces[3:]), "ab" * 2_000_000]:
        assert own.ids(text).tolist() == [*public.encode(text, add_special_tokens=False).ids, packing.END]


def test_job_packs_long_white_space(spark):
    assert sum(r.length for r in packing.pack(documents(spark, [f"a{' ' * 1_500_000}b", "c"])).collect()) == 1_500_004


def cost_of(windows: list[int], cost: dict[int, int], size: int) -> int:
    total, start = 0, 0
    for end in windows:
        length = end - start
        total += cost[end] + packing.NEW_SEQUENCE + (0 if length in packing.EXACT or length == size else size - length)
        start = end
    return total


def test_windows_are_the_cheapest(rng):
    for _ in range(200):
        gaps = [rng.randrange(1, 60) for _ in range(11)]
        cuts = np.cumsum(gaps).tolist()
        cost = {c: rng.choice([0, 2, 64]) for c in cuts}
        best = None
        for chosen in range(1 << (len(cuts) - 1)):
            windows = [c for i, c in enumerate(cuts[:-1]) if chosen >> i & 1] + [cuts[-1]]
            if all(b - a <= 150 for a, b in zip([0, *windows], windows, strict=False)):
                value = cost_of(windows, cost, 150)
                best = value if best is None else min(best, value)
        found = packing.best_windows(np.array(cuts), np.array([cost[c] for c in cuts]), 150).tolist()
        assert found[-1] == cuts[-1] and cost_of(found, cost, 150) == best
