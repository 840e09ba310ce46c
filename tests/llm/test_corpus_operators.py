"""The corpus operators against brute force, exact round trips and odd rows.

All texts, personal data and secrets here are made up for the test.
"""

from __future__ import annotations

import os
import random

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from ledgerflow.llm import (
    bpe, decontamination, language_id, near_duplicates, personal_data, quality_classifier, quality_rules, secrets, sharding,
)
from ledgerflow.llm.components import connected_components

WORDS = "sun rain wind snow hail storm cloud fog dew frost ice mist heat cold dry wet".split()


def prose(seed: int, count: int) -> str:
    return " ".join(random.Random(seed).choices(WORDS, k=count))


def odd_documents(spark, extra: str = "spans"):
    """Null id, null and empty text, a repeated row, a long text and a clashing column."""
    rows = [(1, prose(1, 80), "x"), (1, prose(1, 80), "x"), (2, None, None), (3, "", "y"), (None, "one two", "z"), (4, prose(2, 30_000), "y")]
    return spark.createDataFrame(rows, f"doc_id bigint, text string, {extra} string")


def test_near_duplicates_equal_brute_force(spark):
    rng = random.Random(3)
    base = [rng.getrandbits(64) for _ in range(40)]
    codes = {b ^ sum(1 << k for k in rng.sample(range(64), rng.randrange(5))) for b in base for _ in range(12)}
    codes = np.array(sorted(codes), np.uint64)
    parent = list(range(len(codes)))

    def find(x):
        while parent[x] != x:
            x = parent[x]
        return x

    for i in range(len(codes)):
        for j in np.flatnonzero(np.bitwise_count(codes ^ codes[i]) <= 3):
            a, b = find(i), find(int(j))
            parent[max(a, b)] = min(a, b)
    prints = spark.createDataFrame([(int(c),) for c in codes.view(np.int64)], "fingerprint bigint")
    roots = {r["node"]: r["root"] for r in connected_components(near_duplicates.fingerprint_links(prints)).collect()}
    signed = codes.view(np.int64).tolist()
    got = [roots.get(c, c) for c in signed]
    groups = lambda labels: {frozenset(i for i, x in enumerate(labels) if x == y) for y in set(labels)}
    assert groups(got) == groups([find(i) for i in range(len(codes))])


def test_one_document_of_each_group_stays(spark):
    docs = odd_documents(spark)
    kept = near_duplicates.drop_near_duplicates(docs)
    assert kept.columns == docs.columns
    assert sorted((r.doc_id is None, r.doc_id) for r in kept.collect() if r.doc_id) == [(False, 1), (False, 2), (False, 4)]
    assert near_duplicates.drop_near_duplicates(docs.limit(0)).count() == 0


def test_unrelated_texts_stay_whatever_their_ids(spark):
    texts = [" ".join(f"{w}{k}" for w in WORDS) for k in range(6)]
    rows = [*((None, t) for t in texts[:3]), (None, texts[0]), *((7, t) for t in texts[3:]), (7, texts[3]), (8, texts[4])]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string")
    kept = sorted((r.text, r.doc_id) for r in near_duplicates.drop_near_duplicates(docs).collect())
    assert kept == sorted(zip(texts, [None] * 3 + [7] * 3, strict=True))


def test_shards_are_exact_and_gapless(spark):
    rows = [(k % 7 or None, "t") for k in range(1003)]
    docs = spark.createDataFrame(rows, "doc_id int, shard string").repartition(5)
    got = sharding.shuffle_into_shards(docs, 8).toPandas()
    sizes = got.groupby("shard").slot.agg(["count", "min", "max", "nunique"])
    assert sorted(set(sizes["count"])) == [125, 126] and (sizes["min"] == 0).all()
    assert (sizes["max"] + 1 == sizes["count"]).all() and (sizes["nunique"] == sizes["count"]).all()
    assert sharding.shuffle_into_shards(docs.limit(0), 8).count() == 0


def test_large_hypergeometric_draws_have_the_right_mean():
    rng = np.random.default_rng(1)
    draws = [sharding._hypergeometric(rng, 3 * 10**9, 10**9, 10_000) for _ in range(200)]
    assert abs(np.mean(draws) - 7500) < 5 * 43 / 200**0.5
    assert sharding._hypergeometric(rng, 2 * 10**9, 5, 2 * 10**9 + 5) == 2 * 10**9


def test_text_counts_on_odd_texts(spark):
    texts = ["a b c a b c", " \t\n", None, "x\nx\n\ny | #", "a a a a"]
    docs = spark.createDataFrame([(k, t, "c") for k, t in enumerate(texts)], "doc_id int, text string, n_words string")
    got = {r.doc_id: tuple(r[c] for c in quality_rules.COUNTS) for r in quality_rules.text_counts(docs).collect()}
    assert got == {0: (6, 6, 0, 0, 6), 1: (0, 0, 0, 0, 0), 2: (0, 0, 0, 0, 0), 3: (5, 5, 2, 1, 0), 4: (4, 4, 0, 0, 4)}


def test_outliers_are_rejected_and_plain_texts_kept(spark):
    rows = [(k, prose(k, 120), None, "s") for k in range(150)]
    rows += [(1000 + k, " ### ".join(prose(k, 120).split()), None, "s") for k in range(15)]
    docs = spark.createDataFrame(rows, "doc_id int, text string, lang string, source string")
    kept = {r.doc_id for r in quality_rules.apply_quality_rules(docs).filter("kept").collect()}
    assert kept == set(range(150))


def varied(seed: int, count: int) -> list[str]:
    rng = random.Random(seed)
    return [rng.choice(WORDS) + rng.choice("abcdefgh") + rng.choice("abcdefgh") for _ in range(count)]


def test_repeated_words_alone_reject_a_text(spark):
    rows = [(k, " ".join(varied(k, 100)), "en", "s") for k in range(150)]
    for k, again in enumerate((21, 23, 24)):
        words = varied(1000 + k, 100 - again)
        rows.append((1000 + k, " ".join(words + words[:again]), "en", "s"))
    docs = spark.createDataFrame(rows, "doc_id int, text string, lang string, source string")
    got = quality_rules.apply_quality_rules(docs).collect()
    assert not any(r.base_failed for r in got)
    assert {r.doc_id for r in got if r.kept} == set(range(150))


def test_small_sources_are_measured_against_their_own_language(spark):
    rows = [(k, " ".join(varied(k, 100)), "en", f"s{k % 9}") for k in range(270)]
    rows += [(1000 + k, " ".join(w + "lainen" for w in varied(k, 100)), "fi", f"s{k % 9}") for k in range(27)]
    docs = spark.createDataFrame(rows, "doc_id int, text string, lang string, source string")
    assert quality_rules.apply_quality_rules(docs).filter("not kept").count() == 0


def test_benchmark_items_are_found_and_clean_texts_left(spark):
    item = " ".join(f"w{k}" for k in range(30))
    benchmark = spark.createDataFrame([(7, item), (8, None), (9, "")], "item_id int, text string")
    leak = f"{prose(1, 50)} {item.upper().replace(' w', ', w')}. {prose(2, 50)}"
    half = f"{prose(1, 50)} {' '.join(item.split()[:15])}"
    docs = spark.createDataFrame([(1, leak, 0), (2, half, 0), (3, None, 0), (4, "", 0)], "doc_id int, text string, matches int")
    found = decontamination.find_benchmark_items(docs, benchmark).filter("size(matches) > 0").collect()
    assert [(r.doc_id, r.matches[0].item_id, r.matches[0].similarity, r.matches[0].start_word) for r in found] == [(1, 7, 1.0, 50)]
    clean = decontamination.drop_contaminated(docs, benchmark)
    assert clean.columns == docs.columns and sorted(r.doc_id for r in clean.collect()) == [2, 3, 4]


def test_personal_data_and_disclosing_terms(spark):
    rows = [(k, f"report {w} by Zorblat writes to zed@mail.org about the {w} plan", "x") for k, w in enumerate(WORDS[:4])]
    rows += [(10 + k, "the plan about it writes the report by nobody", "x") for k in range(40)]
    rows += [(90, None, "y"), (91, "é 1.2.3.4 999.1.1.1 a@b.co_x@y.zz", "z")]
    docs = spark.createDataFrame(rows, "doc_id int, text string, spans string")
    clean = {r.doc_id: (r.text, r.spans) for r in personal_data.remove_personal_data(docs).collect()}
    assert clean[0] == ("report sun by  writes to [email] about the sun plan", "x")
    assert clean[10] == (rows[4][1], "x") and clean[90] == (None, "y")
    assert clean[91][0] == "é [ip] 999.1.1.1 [email][email]"


def test_names_beside_a_value_that_occurs_once_are_generalised(spark):
    rows = [(k, prose(k, 60)) for k in range(200)]
    rows += [(900, f"Zorblat {prose(900, 60)} zed@mail.org {prose(901, 60)} Quibnor")]
    clean = personal_data.remove_personal_data(spark.createDataFrame(rows, "doc_id int, text string"))
    got = {r.doc_id: r.text for r in clean.collect()}
    assert got.pop(900) == f"[name] {prose(900, 60)} [email] {prose(901, 60)} [name]"
    assert got == dict(rows[:200])


def test_encoding_equals_the_tokenizers_library():
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    encoder = bpe.Encoder(bpe.with_lexicon(bpe.load_merges(path), ["the", "then", "hen", "a,", "", "b\n"]))
    rng, letters = random.Random(5), "aaabethn  \n\t.'sé½٣中\x1c\x85\xa0-"
    texts = ["".join(rng.choices(letters, k=rng.randrange(30))) + rng.choice(["", " the then", "<|endoftext|>"]) for _ in range(500)]
    got = encoder.encode(pa.array([t.encode() for t in texts] + [None], pa.binary())).to_pylist()
    library = Tokenizer.from_file(path)
    want = [np.array(library.encode(t, add_special_tokens=False).ids, "<u4").tobytes() for t in texts]
    assert got == [*want, b""]


def test_token_round_trip(spark):
    docs = odd_documents(spark, "token_ids")
    lexicon = bpe.build_lexicon(docs)
    back = bpe.decode_tokens(bpe.encode_texts(docs, lexicon), lexicon).select("text", "decoded").collect()
    assert len(back) == 6 and all(r.decoded == (r.text or "") for r in back)


def test_viterbi_and_chances_equal_brute_force():
    from itertools import product

    rng = np.random.default_rng(4)
    model, scores = secrets.SecretField(), rng.normal(size=(5, 3))
    model.moves = model.moves + rng.normal(size=(3, 3))
    total = lambda tags: scores[range(5), tags].sum() + sum(model.moves[a, b] for a, b in zip(tags, tags[1:], strict=False))
    paths = [p for p in product(range(3), repeat=5) if p[0] != secrets.IN]
    assert tuple(model.decode(scores)) == max(paths, key=total)
    weights = np.exp([total(p) for p in paths])
    chance = [[sum(w for w, p in zip(weights, paths, strict=True) if p[t] == tag) for tag in range(3)] for t in range(5)]
    assert np.allclose(model.chances(scores)[0], np.array(chance) / weights.sum())


def test_secret_spans(spark):
    texts = ['é Token = "abcd1234"', "AKIA" + "Q" * 12, "f" * 31, None, ""]
    docs = spark.createDataFrame([(k, t) for k, t in enumerate(texts)], "doc_id int, text string")
    found = secrets.find_secrets(docs, secrets.train([])).collect()
    assert {r.doc_id: [tuple(s) for s in r.spans] for r in found} == {0: [(2, 0, 19)], 1: [(0, 1, 16)], 2: [], 3: [], 4: []}


@pytest.mark.parametrize("text", [b"", None, b"a", b"x" * 300_000])
def test_models_score_odd_texts(text):
    net = quality_classifier.train([b"good text here", b"### $$$ ###"] * 20, np.array([1, 0] * 20, np.float32))
    assert 0 <= net.scores([text])[0] <= 1
    assert net.scores([b"good text here"])[0] > 0.5 > net.scores([b"### $$$ ###"])[0]
    model = language_id.train([b"the cat and the dog"] * 30 + [b"der hund und die katze"] * 30, ["en"] * 30 + ["de"] * 30)
    names, scores, _ = model.predict([text, b"the dog", b"die katze", b"12 !"])
    assert names[1:] == ["en", "de", "und"] and (names[0] == "und") == (not text) and scores[3] == 0
