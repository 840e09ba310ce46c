"""Find secrets in texts: fixed forms, and a conditional random field for the rest.

Three kinds of secrets have a fixed form.  A linear-chain conditional random field (CRF) adds
what these miss: it tags each word as the beginning of a secret, its inside, or outside, from
the word's shape, the words on both sides and how many words of the text look like code.
Viterbi's algorithm picks the best tags of a line.

The field is trained on Spark's driver with a bounded sample of lines, tagged by the fixed
forms.  The words of the secrets themselves are not features, only their shape.  Each line is
also shown with made-up secrets of other alphabets and lengths, without the words that announce
them, so the field carries over to secrets of other forms and in other settings.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from dataclasses import dataclass, field
from string import ascii_letters, ascii_lowercase, digits

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.llm.common import append_columns, column, read_table, text_part

KINDS = ["assign", "access", "hex", "tagged"]
ASSIGN = re.compile(
    r"""(?:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.ASCII | re.IGNORECASE
)
ACCESS = re.compile(r"AKIA[A-Z0-9]+")
# Equal to [0-9a-f]+ with at least 32 characters: a run is never cut short.
HEX = re.compile(r"(?<![0-9a-f])[0-9a-f]{32,}")
KEYWORDS = (b"password", b"passwd", b"secret", b"token", b"apikey", b"api_key")
KEYWORD_TEXTS = [k.decode() for k in KEYWORDS]
WORD = re.compile(r"[^\x20\x09-\x0D]+")
EDGES = "\"'`()[]{}<>,;:!?"

HIDDEN = ""  # stands for a word whose neighbours must do without it

ALPHABETS = [ascii_letters + digits, ascii_lowercase + digits, ascii_letters + digits + "!$%*+-_/", "0123456789abcdef"]

OUT, BEGIN, IN = range(3)
SAMPLE_LINES = 4000
LINE_WORDS = 400  # longer lines teach nothing
PASSES, RATE = 6, 0.2
LEAST_LETTERS = 8  # shorter words are never secrets
LONG_WORD = 16  # what a longer neighbour says is not looked at
MIXED = re.compile(r"[A-Za-z][0-9]|[0-9][A-Za-z]")
PLAIN = re.compile(r"://|@|[0-9]:[0-9]{2}")  # web and mail addresses, times of day


def base_spans(text: str, raw: bytes) -> list[tuple[int, int, int]]:
    """(start, rank of the kind, end) of the fixed forms; ``raw`` is the text in UTF-8."""
    spans, lower = [], raw.lower()
    if any(k in lower for k in KEYWORDS):
        spans += [(m.start(), 0, m.end()) for m in ASSIGN.finditer(text) if len(m[1]) >= 8]
    if b"AKIA" in raw:
        spans += [(m.start(), 1, m.end()) for m in ACCESS.finditer(text) if m.end() - m.start() >= 16]
    if any(len(w) >= 32 for w in raw.split()):
        spans += [(m.start(), 2, m.end()) for m in HEX.finditer(text)]
    return spans


def may_be_secret(word: str) -> bool:
    """Whether the field looks at the word at all: long enough, with letters next to digits,
    and neither an address nor a time."""
    return len(word) >= LEAST_LETTERS and word.isascii() and MIXED.search(word) is not None and not PLAIN.search(word)


def shape(word: str) -> list[str]:
    """Features of a word that may be a secret: its characters' kinds, length and entropy."""
    core = word.strip(EDGES)
    kinds = "".join(
        mark for mark, test in (("a", str.islower), ("A", str.isupper), ("0", str.isdigit)) if any(map(test, core))
    )
    entropy = -sum(n / len(core) * math.log2(n / len(core)) for n in Counter(core).values()) if core else 0.0
    turns = sum(a.isdigit() != b.isdigit() for a, b in zip(core, core[1:], strict=False))
    letters = [c for c in core.lower() if c.isalpha()]
    vowels = sum(c in "aeiou" for c in letters) / max(len(letters), 1)
    jumps = sum(a.islower() and b.isupper() for a, b in zip(core, core[1:], strict=False))
    marks = "".join(sorted({c for c in core if not c.isalnum()}))[:3]
    return [f"vowels={int(5 * vowels)}", f"jumps={min(jumps, 4)}", f"marks={marks}", f"kinds={kinds}", f"length={min(len(core) // 8, 6)}", f"entropy={int(entropy)}", f"turns={min(turns // 3, 4)}", f"ascii={core.isascii()}"]


def neighbour(word: str | None) -> str:
    """What a word tells about the ones beside it: its letters if it is short."""
    return "edge" if word is None else (re.sub(r"[0-9]", "0", word.lower().strip(EDGES)) or word) if len(word) < LONG_WORD else "long"


def features(words: list[str], at: int, codelike: int) -> list[str]:
    """Features of one word of a line; ``codelike`` describes the whole text."""
    before = words[at - 1] if at else None
    earlier = words[at - 2] if at > 1 else None
    after = words[at + 1] if at + 1 < len(words) else None
    beside = [f"{place}={neighbour(word)}" for place, word in (("-2", earlier), ("-1", before), ("+1", after)) if word != HIDDEN]
    return ["bias", f"text={codelike}", *beside, *shape(words[at])]


def code_share(words: list[str]) -> int:
    """How many of the text's words look like code, in steps."""
    count = sum(1 for w in words if "=" in w or "_" in w or "{" in w)
    return min(4, int(math.log2(1 + 100 * count / max(len(words), 1))))


@dataclass
class SecretField:
    """CRF weights: a row of three per feature, and the moves between tags."""

    weights: dict[str, np.ndarray] = field(default_factory=dict)
    moves: np.ndarray = field(default_factory=lambda: np.array([[0, 0, -1e9], [0, 0, 0], [0, 0, 0]], float))

    def line_scores(self, words: list[str], codelike: int) -> np.ndarray:
        """Score of every tag for every word.  Words that cannot be secrets are always outside."""
        scores = np.zeros((len(words), 3))
        for at, word in enumerate(words):
            if not may_be_secret(word):
                scores[at, BEGIN:] = -1e9
                continue
            for name in features(words, at, codelike):
                if (row := self.weights.get(name)) is not None:
                    scores[at] += row
        return scores

    def decode(self, scores: np.ndarray) -> list[int]:
        """Viterbi: the best sequence of tags.  A line does not start inside a secret."""
        best, back = scores[0] + np.array([0, 0, -1e9]), []
        for row in scores[1:]:
            paths = best[:, None] + self.moves
            back.append(paths.argmax(axis=0))
            best = paths.max(axis=0) + row
        tags = [int(best.argmax())]
        for step in reversed(back):
            tags.append(int(step[tags[-1]]))
        return tags[::-1]

    def chances(self, scores: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Probability of each tag at each word and of each move, by forward and backward sums."""
        count = len(scores)
        ahead, behind = np.zeros((count, 3)), np.zeros((count, 3))
        ahead[0] = scores[0] + np.array([0, 0, -1e9])
        for t in range(1, count):
            ahead[t] = scores[t] + np.logaddexp.reduce(ahead[t - 1][:, None] + self.moves, axis=0)
            behind[-t - 1] = np.logaddexp.reduce(self.moves + scores[-t] + behind[-t], axis=1)
        total = np.logaddexp.reduce(ahead[-1])
        pairs = ahead[:-1, :, None] + self.moves + (scores[1:] + behind[1:])[:, None, :]
        return np.exp(ahead + behind - total), np.exp(pairs - total).sum(axis=0)

    def secrets(self, text: str) -> list[tuple[int, int]]:
        """(start, end) of the secrets in a text."""
        found, codelike = [], None
        for line in re.finditer(r"[^\n]+", text):
            if not MIXED.search(line.group()):
                continue
            tokens = list(WORD.finditer(line.group()))
            words = [t.group() for t in tokens]
            # Without a possible beginning the best tags are all outside.
            if not any(map(may_be_secret, words)):
                continue
            if codelike is None:
                codelike = code_share(WORD.findall(text))
            start = None
            for token, tag in zip(tokens, self.decode(self.line_scores(words, codelike)), strict=True):
                if tag == OUT:
                    start = None
                    continue
                core = token.group().strip(EDGES)
                begin = line.start() + token.start() + token.group().find(core)
                if tag == BEGIN or start is None:
                    start = begin
                    found.append((start, begin + len(core)))
                else:
                    found[-1] = (start, begin + len(core))
        return found


def tagged_lines(text: str) -> list[tuple[list[str], list[int], int]]:
    """Lines with a possible secret as (words, tags, share of code), tagged by the fixed forms."""
    spans, lines = base_spans(text, text.encode()), []
    codelike = code_share(WORD.findall(text))
    for line in re.finditer(r"[^\n]+", text):
        tokens = list(WORD.finditer(line.group()))
        if len(tokens) > LINE_WORDS or not any(may_be_secret(t.group()) for t in tokens):
            continue
        tags, before = [], None
        for t in tokens:
            at = (line.start() + t.start(), line.start() + t.end())
            inside = next((s for s in spans if s[0] < at[1] and at[0] < s[2]), None) if may_be_secret(t.group()) else None
            tags.append(OUT if inside is None else IN if inside == before else BEGIN)
            before = inside
        lines.append(([t.group() for t in tokens], tags, codelike))
    return lines


def varied_lines(words: list[str], tags: list[int], codelike: int, rng: np.random.Generator) -> list[tuple]:
    """The line with other secrets and without the words that announce them, and the line with
    numbers behind ordinary words.

    The fixed forms know few kinds of secrets.  From these the field learns what others look
    like, and that a word with a number is none.
    """
    lines = []
    hide = lambda word: not may_be_secret(word) and any(k in word.lower() for k in KEYWORD_TEXTS)
    for letters in ALPHABETS if BEGIN in tags else ():
        made_up = lambda: "".join(rng.choice(list(letters), rng.integers(LEAST_LETTERS, 41))) + str(rng.integers(10)) + "x"
        other = [made_up() if tag != OUT else HIDDEN if hide(word) else word for word, tag in zip(words, tags, strict=True)]
        lines.append((other, tags, codelike))

    def with_numbers(word: str) -> str:
        parts = [f"{mark}{rng.integers(10 ** rng.integers(1, 5))}" for mark in rng.choice(["", "-", ".", "_"], rng.integers(1, 4))]
        return word[: rng.integers(1, len(word) + 1)] + "".join(parts)

    numbered = [with_numbers(w) if w.isalpha() and rng.random() < 0.3 else w for w in words]
    return [*lines, (numbered, tags, codelike)]


def train(texts: list[str], seed: int = 11) -> SecretField:
    """Maximise the likelihood of the tagged lines by stochastic gradient ascent."""
    lines = [line for text in texts for line in tagged_lines(text)]
    rng, model = np.random.default_rng(seed), SecretField()
    lines = [lines[k] for k in rng.permutation(len(lines))[:SAMPLE_LINES]]
    lines += [more for line in lines for more in varied_lines(*line, rng)]
    if not any(BEGIN in tags for _, tags, _ in lines):
        model.weights["bias"] = np.array([0, -1e9, -1e9])
        return model
    for step in range(PASSES):
        rate = RATE / (1 + step)
        for k in rng.permutation(len(lines)).tolist():
            words, tags, codelike = lines[k]
            chance, moved = model.chances(model.line_scores(words, codelike))
            for at, word in enumerate(words):
                if may_be_secret(word):
                    change = -rate * chance[at]
                    change[tags[at]] += rate
                    for name in features(words, at, codelike):
                        model.weights[name] = model.weights.get(name, 0) + change
            for a, b in zip(tags, tags[1:], strict=False):
                moved[a, b] -= 1
            moved[OUT, IN] = 0
            model.moves -= rate * moved
    return model


def train_secret_field(docs: DataFrame, text: str = "text", documents: int = 3000, most_letters: int = 10_000) -> SecretField:
    """Fit the field on about ``documents`` texts, half of them with a word that could be a
    secret.  Of a long text a part of ``most_letters`` characters counts."""
    texts = docs.select(text_part(column(text), most_letters).alias("text")).dropna()
    texts = texts.withColumn("likely", F.col("text").rlike(r"[0-9a-f]{32}|AKIA[A-Z0-9]{12}"))
    sizes = {r["likely"]: r["count"] for r in texts.groupBy("likely").count().collect()}
    half = {likely: F.lit(documents / 2 / sizes.get(likely, 1)) for likely in (True, False)}
    share = F.when(F.col("likely"), half[True]).otherwise(half[False])
    return train(sorted(r["text"] for r in texts.filter(F.rand(13) < share).select("text").collect()))


def find_secrets(docs: DataFrame, model: SecretField, text: str = "text") -> DataFrame:
    """``docs`` with ``spans``: start, rank of the kind in ``KINDS`` and end, sorted.

    Offsets are code points.  A null text has no spans; a column named ``spans`` is replaced.
    Secrets that the field finds and a fixed form already covers are left out.
    """

    def search(raw: bytes | None) -> list[tuple[int, int, int]]:
        if not raw:
            return []
        body = raw.decode("utf-8", "replace")
        spans = base_spans(body, raw)
        more = model.secrets(body)
        return sorted(spans + [(a, 3, b) for a, b in more if not any(s < b and a < e for s, _, e in spans)])

    added = "spans array<struct<start:int,rank:int,end:int>>"
    return append_columns(docs, added, lambda: lambda texts: [list(map(search, texts))], text)


def _count(rank: int) -> Column:
    """How many of a document's spans are of one kind."""
    return F.size(F.filter("spans", lambda span: span["rank"] == rank)).cast("bigint")


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets in every document: counts by kind, and all spans as kind:start:end."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    found = find_secrets(docs, train_secret_field(docs))
    names = F.array(*map(F.lit, KINDS))
    written = lambda spans: F.array_join(
        F.transform(spans, lambda s: F.concat_ws(":", F.element_at(names, s["rank"] + 1), s["start"], s["end"])), ","
    )
    counts = [_count(k).alias(f"n_{KINDS[k]}") for k in range(3)]
    base = F.sha2(written(F.filter("spans", lambda s: s["rank"] < 3)), 256)
    return found.select("doc_id", *counts, base.alias("base_sha256"), written(F.col("spans")).alias("spans"))
