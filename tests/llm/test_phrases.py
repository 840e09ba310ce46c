"""Phrase mining against a brute-force count over texts made up for the test."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from ledgerflow.llm import collocations

WORDS = "Sun rain WIND snow É hail x\x1cy storm cloud".split(" ")


def made_up_texts() -> list[tuple]:
    rng, rows = random.Random(4), []
    for k in range(150):
        words = rng.choices(WORDS, weights=range(9, 0, -1), k=60)
        gaps = rng.choices([" ", "\t", "  ", ". ", ",", "\n", "?!"], weights=[60, 5, 5, 3, 3, 2, 1], k=60)
        rows.append((["en", "de", None][k % 3], "".join(w + g for w, g in zip(words, gaps, strict=True))))
    rows += [("en", "new york city " * 12), ("en", None), (None, ""), ("und", "new york")]
    return [*rows, *rows[:10]]


def brute_force(rows: list[tuple], top: int, least: int) -> list[tuple]:
    counts, found = defaultdict(Counter), []
    for lang, text in rows:
        low = re.sub("[A-Z]+", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", low):
            words = re.findall(r"[^\x20\x09]+", piece)
            for width in (1, 2, 3):
                counts[lang or "und"].update(tuple(words[k : k + width]) for k in range(len(words) - width + 1))
    for lang, count in counts.items():
        phrases = {p: a for p, a in count.items() if len(p) > 1 and a >= least}
        rows = []
        for p, a in phrases.items():
            if any(len(q) > len(p) and p in (q[:2], q[1:]) and 100 * b >= 50 * a for q, b in phrases.items()):
                continue
            score, cut = min((1_000_000 * a * a // (count[p[:k]] * count[p[k:]]), k) for k in range(1, len(p)))
            rows.append((-score, -a, " ".join(p).encode(), count[p[:cut]], count[p[cut:]]))
        total = sum(a for p, a in count.items() if len(p) == 1)
        found += [(lang, k, p.decode(), -a, l, r, total, -s) for k, (s, a, p, l, r) in enumerate(sorted(rows)[:top], 1)]
    return sorted(found)


@pytest.mark.parametrize("most_words, most_pairs", [(1 << 20, 1 << 21), (1 << 20, 7), (5, 3), (0, 0)])
def test_phrases_equal_brute_force(spark, most_words, most_pairs):
    docs = spark.createDataFrame(made_up_texts(), "lang string, text string").repartition(3)
    got = collocations.mine_phrases(docs, top=30, most_words=most_words, most_pairs=most_pairs)
    assert sorted(map(tuple, got.collect())) == brute_force(made_up_texts(), 30, 10)


def test_scores_beyond_64_bits_are_exact(spark):
    # Counts made up so that a million times their square passes 64 bits.
    a, l = 3_000_000_019, 3_000_000_020
    row = spark.createDataFrame([(a, l, l)], "a bigint, l bigint, r bigint").select(collocations.binding_score().alias("s"))
    assert row.head()["s"] == 1_000_000 * a * a // (l * l)


@pytest.mark.parametrize("tile_bits", [1, 3, 11])
def test_tiles_count_every_pair(tile_bits):
    rng = np.random.default_rng(1)
    left, right = rng.zipf(1.3, 5000) % 5000, rng.zipf(1.3, 5000) % 3000
    got = collocations.count_tiles(left, right, tile_bits)
    assert dict(zip(zip(*map(np.ndarray.tolist, got[:2])), got[2].tolist())) == Counter(zip(left.tolist(), right.tolist()))


def test_no_documents_give_no_phrases(spark):
    assert collocations.mine_phrases(spark.createDataFrame([], "lang string, text string")).count() == 0
