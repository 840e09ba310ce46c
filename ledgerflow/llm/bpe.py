"""Byte-level BPE encoding and decoding with a transducer lexicon of frequent words.

A word is what stands between two spaces, with the space before it.  The corpus' most
frequent words are encoded once and compiled into a minimal acyclic transducer: an automaton
whose words share their prefixes and suffixes, and whose arcs add up to the word's number, by
which its ids are found.  Together with the merge table it is one file of plain arrays, which
Spark ships to every executor and all its tasks memory-map.  Words that are not in the
lexicon are merged exactly, many at a time.

Token ids are stored as little-endian unsigned 32-bit integers in a binary column.
"""

from __future__ import annotations

import json
import os
import pickle
import uuid
from collections.abc import Iterable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark import SparkFiles
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.llm.common import append_columns, column, read_table, stored
from ledgerflow.session import checkpoint_root

TOKENIZER_FILE = "byte_bpe_50k.json"
# How byte-level BPE cuts a text before merging.
PARTS = regex.compile(
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\p{White_Space}\p{L}\p{N}]+"
    r"|\p{White_Space}+(?!\P{White_Space})|\p{White_Space}+"
)
LEXICON_WORDS = 300_000
LONG_PART = 64
ENCODED_BYTES = 2 << 20  # of text at once: a word is looked up once in each piece
NO_RANK = np.iinfo(np.int32).max


def default_tokenizer() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)


def byte_letters() -> dict[str, int]:
    """The printable character that stands for each byte in a byte-level vocabulary."""
    plain = [b for b in range(256) if 33 <= b <= 126 or 161 <= b <= 172 or b >= 174]
    others = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + n): b for n, b in enumerate(others)}


def load_merges(path: str) -> dict[str, np.ndarray]:
    """The arrays of a byte-level BPE tokenizer file.

    ``pairs`` holds the mergeable pairs of ids as sorted numbers, ``ranks`` and ``merged``
    their order and result, ``letters`` the id of each byte, and ``bytes`` with ``ends`` the
    bytes of each id.
    """
    with open(path, encoding="utf-8") as file:
        spec = json.load(file)
    split = spec["pre_tokenizer"]
    if spec["normalizer"] or split["type"] != "ByteLevel" or split["add_prefix_space"] or spec["model"]["type"] != "BPE":
        raise ValueError(f"{path} is not a plain byte-level BPE tokenizer")
    letters, vocabulary = byte_letters(), spec["model"]["vocab"]
    special = {t["content"]: t["id"] for t in spec["added_tokens"]}
    texts = {i: bytes(letters[c] for c in token) for token, i in vocabulary.items()}
    texts |= {i: token.encode() for token, i in special.items()}
    merges = [m.split(" ") if isinstance(m, str) else m for m in spec["model"]["merges"]]
    left, right = (np.array([vocabulary[m[k]] for m in merges], np.int64) for k in (0, 1))
    merged = np.array([vocabulary[a + b] for a, b in merges], np.int32)
    # Merging all places of a pair at once is exact if a merge never enables an earlier one.
    born = np.full(max(texts) + 1, -1)
    born[merged] = np.arange(len(merges))
    if len(set(merged.tolist())) < len(merged) or (np.maximum(born[left], born[right]) >= np.arange(len(merges))).any():
        raise ValueError(f"{path} has merges out of order")
    order = np.argsort(left << 32 | right)
    listed = [texts.get(i, b"") for i in range(max(texts) + 1)]
    return {
        "pairs": (left << 32 | right)[order],
        "ranks": order.astype(np.int32),
        "merged": merged,
        "letters": np.array([vocabulary[c] for c, _ in sorted(letters.items(), key=lambda x: x[1])], np.int64),
        "bytes": np.frombuffer(b"".join(listed), np.uint8),
        "ends": np.cumsum([0, *map(len, listed)]),
        "special": np.frombuffer(pickle.dumps(special), np.uint8),
    }


def pair_ranks(arrays: dict[str, np.ndarray], left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Merge order of each pair of ids, ``NO_RANK`` for pairs that don't merge."""
    pairs = left << 32 | right
    at = np.minimum(np.searchsorted(arrays["pairs"], pairs), len(arrays["pairs"]) - 1)
    return np.where(arrays["pairs"][at] == pairs, arrays["ranks"][at], NO_RANK)


def merge_parts(arrays: dict[str, np.ndarray], words: list[bytes]) -> list[bytes]:
    """Exact BPE ids of each non-empty part of a text, as packed 32-bit integers.

    In each round every part merges all places of its first mergeable pair.
    """
    ids = arrays["letters"][np.frombuffer(b"".join(words), np.uint8)]
    word = np.repeat(np.arange(len(words)), [len(w) for w in words])
    ranks = np.full(len(ids), NO_RANK, np.int32)
    inner = np.flatnonzero(word[1:] == word[:-1])
    ranks[inner] = pair_ranks(arrays, ids[inner], ids[inner + 1])
    while True:
        first = np.flatnonzero(np.concatenate(([True], word[1:] != word[:-1])))
        best = np.minimum.reduceat(ranks, first)
        at = np.flatnonzero((ranks == best[word]) & (ranks != NO_RANK))
        if not len(at):
            break
        # In a run such as "aaa" places overlap: every second one counts, from the left.
        run = np.concatenate(([0], np.cumsum(np.diff(at) != 1)))
        place = np.arange(len(at)) - np.searchsorted(run, run)
        at = at[place % 2 == 0]
        ids[at] = arrays["merged"][ranks[at]]
        keep = np.ones(len(ids), bool)
        keep[at + 1] = False
        moved = np.cumsum(keep)[at] - 1
        ids, word, ranks = ids[keep], word[keep], ranks[keep]
        changed = np.concatenate((moved, moved[moved > 0] - 1))
        joins = changed + 1 < len(ids)
        joins[joins] = word[changed[joins]] == word[changed[joins] + 1]
        ranks[changed] = NO_RANK
        ranks[changed[joins]] = pair_ranks(arrays, ids[changed[joins]], ids[changed[joins] + 1])
    packed, ends = ids.astype("<u4").tobytes(), 4 * np.append(first, len(ids))
    return [packed[a:b] for a, b in zip(ends[:-1].tolist(), ends[1:].tolist(), strict=True)]


def compile_lexicon(encoded: dict[bytes, bytes]) -> dict[str, np.ndarray]:
    """Minimal acyclic transducer from words to their numbers, and the ids of each number."""
    words = sorted(encoded)
    states: dict[tuple, int] = {}
    path: list[tuple[list[bool], list[tuple[int, int]]]] = [([False], [])]
    before = b""

    def freeze(depth: int) -> None:
        """Give the states below ``depth`` their final form; equal ones become one."""
        while len(path) - 1 > depth:
            final, arcs = path.pop()
            state = states.setdefault((final[0], tuple(arcs)), len(states))
            path[-1][1].append((before[len(path) - 1], state))

    for word in words:
        freeze(len(os.path.commonprefix([before, word])))
        path.extend(([False], []) for _ in range(len(word) - len(path) + 1))
        path[-1][0][0] = True
        before = word
    freeze(0)
    root = (False, tuple(path[0][1]), "root")
    states[root] = len(states)
    below, arcs = [], []
    for state, (final, out, *_) in enumerate(states):
        passed = int(final)
        for byte, target in out:
            arcs.append((state << 8 | byte, target, passed))
            passed += below[target]
        below.append(passed)
    table = np.array(arcs, np.int64).reshape(-1, 3)
    return {
        "arcs": np.ascontiguousarray(table[:, 0]),
        "targets": np.ascontiguousarray(table[:, 1]),
        "passed": np.ascontiguousarray(table[:, 2]),
        "final": np.array([final for final, *_ in states], bool),
        "ids": np.frombuffer(b"".join(encoded[w] for w in words), np.uint8),
        "id_ends": np.cumsum([0, *(len(encoded[w]) for w in words)]),
    }


def look_up(arrays: dict[str, np.ndarray], letters: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Number of each word in the lexicon, -1 for other words; all words walk in step.

    Word ``k`` is ``letters[ends[k] : ends[k + 1]]``.
    """
    begins, lengths = ends[:-1], np.diff(ends)
    numbers = np.full(len(begins), -1, np.int64)
    if not len(arrays["arcs"]):
        return numbers
    live, number = np.arange(len(begins)), np.zeros(len(begins), np.int64)
    state, step = np.full(len(begins), len(arrays["final"]) - 1), 0
    while len(live):
        ended = lengths[live] == step
        done = ended & arrays["final"][state]
        numbers[live[done]] = number[done]
        live, state, number = live[~ended], state[~ended], number[~ended]
        arc = state << 8 | letters[begins[live] + step]
        at = np.minimum(np.searchsorted(arrays["arcs"], arc), len(arrays["arcs"]) - 1)
        known = arrays["arcs"][at] == arc
        live, at = live[known], at[known]
        state, number, step = arrays["targets"][at], number[known] + arrays["passed"][at], step + 1
    return numbers


def gather(data: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The ranges of ``data`` that begin at ``starts``, one after the other."""
    shift = starts - (np.cumsum(lengths) - lengths)
    return data[np.repeat(shift, lengths) + np.arange(int(lengths.sum()))]


def binary_array(data: np.ndarray, lengths: np.ndarray) -> pa.Array:
    """Arrow array whose values are consecutive runs of bytes of ``data``."""
    ends = np.concatenate(([0], np.cumsum(lengths))).astype(np.int32)
    return pa.Array.from_buffers(pa.binary(), len(lengths), [None, pa.py_buffer(ends), pa.py_buffer(data)])


def buffers_of(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Bytes and ends of the values of a binary or string array."""
    ends = np.frombuffer(texts.buffers()[1], np.int32)[texts.offset : texts.offset + len(texts) + 1]
    return np.frombuffer(texts.buffers()[2] or b"", np.uint8), ends.astype(np.int64)


def save_arrays(spark: SparkSession, arrays: dict[str, np.ndarray]) -> str:
    """Write the arrays as one file to the shared folder and ship it to the executors.

    Returns the file's name, for :func:`mapped_arrays`.
    """
    layout, body, at = {}, [], 0
    for key, value in arrays.items():
        data = value.tobytes() + bytes(-value.nbytes % 8)
        layout[key] = (value.dtype.str, at, len(value))
        body.append(data)
        at += len(data)
    head = pickle.dumps(layout)
    head += bytes(-len(head) % 8)
    name = f"lexicon-{uuid.uuid4().hex}.bin"
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{checkpoint_root(spark).rstrip('/')}/{name}")
    files = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    out = files.create(path)
    out.write(bytearray(len(head).to_bytes(8, "little") + head + b"".join(body)))
    out.close()
    spark.sparkContext.addFile(files.makeQualified(path).toString())
    return name


def mapped_arrays(name: str) -> dict[str, np.ndarray]:
    """The arrays of a shipped file, memory-mapped."""
    data = np.memmap(SparkFiles.get(name), np.uint8, mode="r")
    size = int(data[:8].view(np.int64)[0])
    layout, start = pickle.loads(data[8 : 8 + size].tobytes()), 8 + size
    return {
        key: np.asarray(data[start + at : start + at + count * np.dtype(kind).itemsize]).view(kind)
        for key, (kind, at, count) in layout.items()
    }


class Encoder:
    """Encodes texts with the arrays of a tokenizer and its lexicon."""

    def __init__(self, arrays: dict[str, np.ndarray]):
        self.arrays = arrays
        special = pickle.loads(arrays["special"].tobytes())
        self.special = {token: int(i).to_bytes(4, "little") for token, i in special.items()}
        self.cut = regex.compile("|".join(map(regex.escape, sorted(special, key=len, reverse=True))) or r"(?!)")
        self.ids = arrays["ids"].view("<u4")
        self.starts = np.append(arrays["id_ends"][:-1] // 4, 0)
        self.lengths = np.append(np.diff(arrays["id_ends"]) // 4, 0)

    def encode(self, texts: pa.Array) -> pa.Array:
        """Packed ids of each text of a binary array; a null text has none.

        Each distinct word is encoded once.  White space next to the space between two words
        is cut together with it, so a text with such a place is encoded as a whole.
        """
        split = pc.split_pattern(pc.fill_null(texts, b"").view(pa.string()), " ")
        coded = split.flatten().dictionary_encode()
        first, word = split.offsets.to_numpy()[:-1].astype(np.int64), coded.indices.to_numpy().astype(np.int64)
        numbers = look_up(self.arrays, *buffers_of(coded.dictionary))
        unseen = np.flatnonzero(numbers < 0)
        names = [w.decode("utf-8", "replace") for w in coded.dictionary.take(pa.array(unseen)).view(pa.binary()).to_pylist()]
        bound = np.zeros(len(numbers), bool)
        bound[unseen] = [not w or w[0].isspace() or w[-1].isspace() for w in names]
        begin = [coded.dictionary[k].as_py() for k in word[first].tolist()]
        joined = bound[word]
        joined[first] = [w[-1:].isspace() for w in begin]
        whole = np.logical_or.reduceat(joined, first) if len(first) else np.zeros(0, bool)
        for k in np.flatnonzero(whole).tolist():
            begin[k] = texts[k].as_py().decode("utf-8", "replace")
        # The ids of all words: of the lexicon, of unseen words, and of what begins a text.
        own = [" " + w for w in names] + begin
        merged = self.merge(own)
        more = np.array([len(merged[w]) // 4 for w in own], np.int64)
        pool = np.concatenate((self.ids, np.frombuffer(b"".join(map(merged.__getitem__, own)), "<u4")))
        more_starts = len(self.ids) + np.cumsum(more) - more
        starts, lengths = self.starts[numbers], self.lengths[numbers]
        starts[unseen], lengths[unseen] = more_starts[: len(unseen)], more[: len(unseen)]
        starts, lengths = starts[word], lengths[word]
        lengths[np.repeat(whole, np.diff(np.append(first, len(word))))] = 0
        starts[first], lengths[first] = more_starts[len(unseen) :], more[len(unseen) :]
        sizes = np.add.reduceat(lengths, first) if len(first) else lengths
        return binary_array(gather(pool, starts, lengths), 4 * sizes)

    def merge(self, texts: Iterable[str]) -> dict[str, bytes]:
        """Exact ids of whole texts."""
        parts = {text: self.parts(text) for text in texts}
        ids = dict(self.special)
        new = list({part for cut in parts.values() for part in cut} - ids.keys())
        raw = [part.encode() for part in new]
        # Long parts take many rounds, which should not hold up the others.
        short = [k for k, part in enumerate(raw) if len(part) <= LONG_PART]
        for group in [short, *([k] for k, part in enumerate(raw) if len(part) > LONG_PART)]:
            if group:
                merged = merge_parts(self.arrays, [raw[k] for k in group])
                ids.update(zip((new[k] for k in group), merged, strict=True))
        return {text: b"".join(map(ids.__getitem__, cut)) for text, cut in parts.items()}

    def parts(self, text: str) -> list[str]:
        """The parts in which merges happen; a special token in the text is one of them."""
        if text[:1] == " " and text[1:].isalpha():  # the usual word, known to be one part
            return [text]
        found, at = [], 0
        for token in self.cut.finditer(text):
            found += PARTS.findall(text[at : token.start()])
            found.append(token.group())
            at = token.end()
        return found + PARTS.findall(text[at:] if at else text)


def frequent_words(docs: DataFrame, text: str, words: int) -> list[str]:
    """Up to ``words`` words, all those that occur more often than some number of times."""
    every = docs.select(F.explode(F.split(column(text), " ")).alias("word"))
    counts = stored(every.groupBy("word").agg(F.count("*").alias("n")).filter("n > 1"), "words")
    # Counts fall into a few hundred bands; as many whole bands are taken as fit.
    band = F.floor(16 * F.log2("n"))
    least, taken = None, 0
    for row in counts.groupBy(band.alias("band")).count().orderBy(F.desc("band")).collect():
        taken += row["count"]
        if taken > words:
            break
        least = row["band"]
    return [] if least is None else [r["word"] for r in counts.filter(band >= least).select("word").collect()]


def build_lexicon(docs: DataFrame, tokenizer: str | None = None, text: str = "text", words: int = LEXICON_WORDS) -> str:
    """Compile the corpus' frequent words; returns the name of the shipped lexicon file."""
    arrays = load_merges(tokenizer or default_tokenizer())
    return save_arrays(docs.sparkSession, with_lexicon(arrays, frequent_words(docs, text, words)))


def with_lexicon(arrays: dict[str, np.ndarray], words: list[str]) -> dict[str, np.ndarray]:
    """The tokenizer's arrays and those of a lexicon of ``words``, each encoded after a space."""
    plain = [w for w in words if w and not w[0].isspace() and not w[-1].isspace()]
    merged = Encoder(arrays | compile_lexicon({})).merge([" " + w for w in plain])
    return arrays | compile_lexicon({w.encode(): merged[" " + w] for w in plain})


def encode_texts(docs: DataFrame, lexicon: str, text: str = "text") -> DataFrame:
    """``docs`` with ``token_ids``; null and empty texts have no tokens."""

    def start_task():
        encoder = Encoder(mapped_arrays(lexicon))
        return lambda texts: [encoder.encode(texts)]

    return append_columns(docs, "token_ids binary", start_task, text, arrow=True, piece_bytes=ENCODED_BYTES)


def decode_tokens(docs: DataFrame, lexicon: str, token_ids: str = "token_ids") -> DataFrame:
    """``docs`` with ``decoded``, the text of the ids; null ids give an empty text."""

    def start_task():
        arrays = mapped_arrays(lexicon)
        data, starts, sizes = np.array(arrays["bytes"]), arrays["ends"][:-1], np.diff(arrays["ends"])

        def decode(packed: pa.Array) -> list[pa.Array]:
            values, ends = buffers_of(pc.fill_null(packed, b""))
            ids = values[ends[0] : ends[-1]].view("<u4") if len(values) else np.zeros(0, np.uint32)
            upto = np.concatenate(([0], np.cumsum(sizes[ids])))
            texts = binary_array(gather(data, starts[ids], sizes[ids]), np.diff(upto[(ends - ends[0]) // 4]))
            try:
                return [texts.cast(pa.string())]
            except pa.ArrowInvalid:  # ids that don't come from a text
                return [pa.array([t.decode("utf-8", "replace") for t in texts.to_pylist()])]

        return decode

    return append_columns(docs, "decoded string", start_task, token_ids, arrow=True)


def document_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Token count of every document, with digests of its ids and of the decoded text."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    lexicon = build_lexicon(docs)
    tokens = decode_tokens(encode_texts(docs, lexicon).select("doc_id", "token_ids"), lexicon)
    return tokens.select(
        "doc_id",
        (F.octet_length("token_ids") / 4).cast("bigint").alias("n_tokens"),
        F.sha2("token_ids", 256).alias("ids_sha256"),
        F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"),
    )
