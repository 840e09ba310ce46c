"""Mixing sources: targets, permutations, shards and the mixed texts, on texts made up for the test."""

from __future__ import annotations

import random
from collections import Counter

import numpy as np
import pytest

from ledgerflow.llm import mixing


@pytest.mark.parametrize("size", [1, 2, 3, 17, 100, 4097])
def test_permutation_takes_every_index_once(size):
    got = mixing.permuted(np.arange(size), size, 9)
    assert sorted(got.tolist()) == list(range(size))
    assert mixing.permuted(got, size, 9, back=True).tolist() == list(range(size))


def test_targets_stop_at_three_times_the_size():
    assert mixing.source_targets([100, 10, 5, 1000], [5, 2, 1, 5]) == [300, 30, 15, 770]
    assert mixing.source_targets([0, 10], [5, 2]) == [0, 10]


@pytest.mark.parametrize("size, words", [(1000, 1), (1000, 999), (1000, 1000), (1000, 2500), (7, 21), (65, 64), (64, 128)])
def test_slots_take_exactly_the_words_due(size, words):
    slots, last = mixing.slots_due(size, words, 2, 64, 1)
    blocks = -(-size // 64)
    at = np.arange(slots)
    number = mixing.permuted(at % blocks, blocks, mixing._key(2, at // blocks, 1))
    takes = np.minimum(64, size - number * 64)
    assert takes[:-1].sum() + last == words and 0 < last <= takes[-1]


def test_shards_are_full_and_sources_give_what_is_due():
    drawn = mixing.draw_shards([700, 0, 250, 33], 100, 1)
    assert drawn.sum(axis=0).tolist() == [700, 0, 250, 33] and drawn.sum(axis=1).tolist() == [100] * 9 + [83]


def made_up_documents() -> list[tuple]:
    rng = random.Random(1)
    rows = [(k, " ".join(f"{k}:{j}" for j in range(rng.choice([1, 5, 40, 300]))), "ab"[k % 5 == 0] if k % 7 else None, k) for k in range(200)]
    return [*rows, (500, None, "a", 0), (501, "", "c", 0), (502, "\t \n", None, 0), (None, "lost:1", "b", 0), rows[3], rows[3]]


def test_mix_holds_the_words_it_counts(spark):
    docs = spark.createDataFrame(made_up_documents(), "doc_id int, text string, source string, size int")
    mixture = mixing.mix_sources(docs.repartition(3), block_words=32, shard_slots=50)
    counted = mixing.taken_words(mixture).select("doc_id", "source", "size", "source_size", "target", "taken").collect()
    again = mixing.taken_words(mixing.mix_sources(docs.repartition(7), block_words=32, shard_slots=50, with_text=False))
    order = lambda rows: sorted(rows, key=str)
    assert order(counted) == order(again.select(*counted[0].__fields__).collect())
    assert Counter(r.doc_id for r in counted) == Counter(r[0] for r in made_up_documents())
    assert all(0 <= r.taken <= 3 * r.size for r in counted)
    given, targets = Counter(), {r.source: r.target for r in counted}
    for r in counted:
        given[r.source] += r.taken
    assert given == {s: int(t) for s, t in targets.items()}

    slots = mixing.mixed_texts(mixture).collect()
    words = Counter(w.split(":")[0] for r in slots for w in r.text.split(" "))
    taken = Counter()
    for r in counted:
        taken["lost" if r.doc_id is None else str(r.doc_id)] += r.taken
    assert words == +taken
    assert max(len(r.text.split(" ")) for r in slots) == 32 and len({(r.shard, r.slot) for r in slots}) == len(slots)


def test_no_documents(spark):
    docs = spark.createDataFrame([], "doc_id int, text string, source string")
    assert mixing.taken_words(mixing.mix_sources(docs)).count() == 0
    one = spark.createDataFrame([(1, None, None)], "doc_id int, text string, source string")
    assert [r.taken for r in mixing.taken_words(mixing.mix_sources(one)).collect()] == [0]
