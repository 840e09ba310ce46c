"""Every corpus operator on empty tables and on odd rows, and the language model by brute force.

All texts here are made up for the test.
"""

from __future__ import annotations

import math
import random
from collections import Counter

import numpy as np
import pytest

from ledgerflow.llm import (
    bpe, decontamination, language_id, language_model, near_duplicates, personal_data, quality_classifier, quality_rules,
    secrets, sharding,
)

WORDS = "sun rain wind snow hail storm cloud fog dew frost ice mist heat cold dry wet".split()
SCHEMA = "doc_id bigint, text string, lang string, source string, score string, spans string, fingerprint string, kept string"


def prose(seed: int, count: int) -> str:
    return " ".join(random.Random(seed).choices(WORDS, k=count))


def odd_rows() -> list[tuple]:
    texts = {1: prose(1, 80), 2: None, 3: "", 4: " \t\n", 5: prose(5, 30_000), 6: "x" * 200_000, 7: "é\U0001f600\x00 ok", 8: prose(8, 60)}
    rows = [(k, t, None if k % 2 else "en", None if k % 3 else "web", "a", "b", "c", "d") for k, t in texts.items()]
    return [*rows, rows[0], (None, "no id", None, None, None, None, None, None)]


def model_scores(docs):
    counts = language_model.count_words(docs)
    vocabulary = language_model.build_vocabulary(counts, docs.count())
    return language_model.score_texts(docs, vocabulary, counts, language_model.train(docs, vocabulary))


def tokens(docs):
    lexicon = bpe.build_lexicon(docs)
    return bpe.decode_tokens(bpe.encode_texts(docs, lexicon), lexicon)


def labels(docs):
    return docs.selectExpr("doc_id", "cast(doc_id % 2 as int) as quality")


def benchmark(docs):
    return docs.selectExpr("doc_id as item_id", "text").filter("doc_id = 8 or doc_id in (2, 3)")


OPERATORS = {
    "quality rules": quality_rules.apply_quality_rules,
    "language": lambda d: language_id.identify_language(d, language_id.train_language_model(d)),
    "language model": model_scores,
    "decontamination": lambda d: decontamination.find_benchmark_items(d, benchmark(d)),
    "tokens": tokens,
    "near duplicates": near_duplicates.near_duplicate_groups,
    "personal data": personal_data.find_personal_data,
    "personal data removed": personal_data.remove_personal_data,
    "secrets": lambda d: secrets.find_secrets(d, secrets.train_secret_field(d)),
    "quality": lambda d: quality_classifier.add_quality_score(d, quality_classifier.train_quality_classifier(d, labels(d))),
    "shards": lambda d: sharding.shuffle_into_shards(d, 8),
}


@pytest.mark.parametrize("name", OPERATORS)
def test_every_row_gets_a_result(spark, name):
    docs = spark.createDataFrame(odd_rows(), SCHEMA).repartition(3)
    got = OPERATORS[name](docs).toPandas()
    want = Counter(r[0] for r in odd_rows())
    assert Counter(None if k != k else int(k) for k in got.doc_id) == want
    assert OPERATORS[name](docs.limit(0)).count() == 0


def test_language_model_counts_and_probabilities(spark):
    texts = [prose(k, 40) + (" Rare%d" % k) * (k % 3) for k in range(60)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")
    counts = language_model.count_words(docs)
    vocabulary = language_model.build_vocabulary(counts, len(texts))
    model = language_model.train(docs, vocabulary)
    heard = spark.createDataFrame([(0, "Sun rain RARE1\tunheard"), (1, None)], "doc_id int, text string")
    got = {r.doc_id: r for r in language_model.score_texts(heard, vocabulary, counts, model).collect()}

    seen = Counter(w for t in texts for w in t.lower().split())
    total, distinct = sum(seen.values()) + len(texts), len(seen) + 1
    chance = lambda n: math.log10((n + 0.1) / (total + 0.1 * (distinct + 1)))
    base = sum(chance(seen[w]) for w in ("sun", "rain", "rare1", "unheard")) + chance(len(texts))
    assert (got[0].n_tokens, got[0].n_known) == (5, 4) and got[0].base_score == pytest.approx(base)
    assert (got[1].n_tokens, got[1].n_known) == (1, 1) and got[1].base_score == pytest.approx(chance(len(texts)))

    # After any context the probabilities of all next tokens add up to 1: every counted word,
    # the end, and what the classes keep for words never seen.
    weights, dim, sums = model.units, language_model.DIM, language_model.log_sums(model.units)
    context = weights[3, dim : 2 * dim] + weights[5, 2 * dim : 3 * dim]
    assert np.exp(weights[:, :dim] @ context + weights[:, -1] - sums[3, 5]).sum() == pytest.approx(1, abs=1e-4)


def test_words_within_a_class_are_predicted_from_their_context(spark, monkeypatch):
    monkeypatch.setattr(language_model, "WORD_UNITS", 2)
    monkeypatch.setattr(language_model, "GROUP_WORDS", 4)
    # After "red" come words that begin with r, after "blue" those with b; all share two endings.
    heads = {"red": [f"r{x}{e}" for x in "klm" for e in ("on", "er")], "blue": [f"b{x}{e}" for x in "klm" for e in ("on", "er")]}
    draw = random.Random(4)
    texts = [" ".join(f"{h} {draw.choice(heads[h])}" for h in draw.choices(list(heads), k=60)) for _ in range(200)]
    docs = spark.createDataFrame(list(enumerate([*texts, "seldon rarer"])), "doc_id int, text string").coalesce(2)
    counts = language_model.count_words(docs)
    vocabulary = language_model.build_vocabulary(counts, len(texts) + 1)
    model = language_model.train(docs, vocabulary)
    heard = ["red rkon blue bker seldon", "", "unheard blue blon rarer red"]
    rows = spark.createDataFrame(list(enumerate(heard)), "doc_id int, text string")
    got = {r.doc_id: r.score for r in language_model.score_texts(rows, vocabulary, counts, model).collect()}

    seen = Counter(w for t in [*texts, "seldon rarer"] for w in t.split())
    units = {w: 1 + k for k, w in enumerate(["blue", "red"] if seen["blue"] > seen["red"] else ["red", "blue"])}
    unit = lambda w: units.get(w) or vocabulary.classes.get(w[-2:].encode(), len(vocabulary.unit_counts) - 1)
    learned = sorted((w for w in seen if w not in units and seen[w] >= 20), key=lambda w: (unit(w), -seen[w], w))
    dim, weights = language_model.DIM, model.units.astype(float)

    def chance(word: str | None, one: int, two: int) -> float:
        """Probability of a word, or of the end, after the units ``one`` and ``two`` places before it."""
        context = weights[one, dim : 2 * dim] + weights[two, 2 * dim : 3 * dim]
        among = np.exp(weights[:, :dim] @ context + weights[:, -1])
        place = unit(word) if word else 0
        share = among[place] / among.sum()
        if not word or word in units:
            return share
        members = [w for w in seen if unit(w) == place and w not in units]
        total = sum(seen[w] + 0.1 for w in members) + 0.1
        if word not in learned:
            return share * (seen[word] + 0.1) / total
        same = [w for w in learned if unit(w) == place]
        at = same.index(word) // 4 * 4
        group = same[at : at + 4]
        scores = np.exp([model.words[learned.index(w), :dim] @ context + model.words[learned.index(w), -1] for w in group])
        return share * sum(seen[w] + 0.1 for w in group) / total * scores[group.index(word)] / scores.sum()

    for k, text in enumerate(heard):
        before, want = [0, 0], 0.0
        for word in [*text.split(), None]:
            want += math.log10(chance(word, before[-1], before[-2]))
            before.append(unit(word) if word else 0)
        assert got[k] == pytest.approx(want, abs=1e-3)
    everything = [*seen, None, "unheardon", "unhearder", "unheard"]
    assert sum(chance(w, units["red"], unit("bkon")) for w in everything) == pytest.approx(1, abs=1e-6)
    # The words' own vectors have learned what their class cannot tell.
    after_red = [chance(w, units["red"], 0) for w in ("rkon", "bkon")]
    assert after_red[0] > 3 * after_red[1]
