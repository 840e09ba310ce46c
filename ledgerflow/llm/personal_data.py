"""Find and remove personal data, and the words that would give it away.

Four kinds of personal data have a fixed form: e-mail addresses, IP addresses, payment card
numbers and phone numbers.  Blanking them is not enough if a word in the same text identifies
the same person.  So the corpus tells how much a term reveals: if ``n_te`` of the ``n_t``
documents with a term hold a value ``e``, the term discloses it with the chance
``P = n_te / n_t``.  Of the ``IC(e)`` bits that single out the value, the pointwise mutual
information ``PMI(t, e) = IC(e) + log2(P)`` is then known, and ``-log2(P)`` bits stay open,
whatever the size of the corpus.  In documents with that value, terms above one chance are
generalised and terms above a higher one removed.

A few shared texts are weak evidence, since every text has words of its own.  ``P`` is
therefore lowered to what ``m`` different texts prove: by ``m^2 / (m^2 + 1)`` for words written
like names, which a single text is enough to generalise, and to the lower limit of a 95 %
confidence interval for all others, which takes four texts.

Everything is DataFrame expressions.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.llm.common import column, read_table, stored, without
from ledgerflow.operators.joins import broadcast_if_small

KINDS = ["email", "ip", "card", "phone", "general", "removed"]
# The guards and possessive loops match what the plain forms match, in linear time:
#   email  [A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+
#   ip     [0-9]+(\.[0-9]+){3}
#   card   [0-9]([ -]?[0-9])+
#   phone  \+[0-9][ ().0-9-]+[0-9]
EMAIL = r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
IP = r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++"
CARD = r"[0-9](?:[\x20-]?[0-9])++"
PHONE = r"\+[0-9][\x20().0-9-]+[0-9]"
BYTE = r"0*(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[0-9]?[0-9])"
TERM = r"\p{L}{3,}+"
# A capitalised word that does not begin a sentence, except the first of a text or line.
NAME = r"""(?<![\p{L}\p{N}])(?<![.!?]["')\]]{0,2}\s{1,3})\p{Lu}\p{L}{2,}+"""


@dataclass(frozen=True)
class Disclosure:
    """Chances of disclosing a value from which on a term goes."""

    generalise: float = 0.5
    remove: float = 0.9
    doubt: float = 0.05


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]+", "")


def _located(text: Column, pattern: Column | str, kind: str) -> Column:
    """Spans of all matches in order: start, rank of the kind, end (exclusive) and value.

    Offsets are code points.  They add up from the matches and the gaps between them.
    """
    pattern = F.lit(pattern) if isinstance(pattern, str) else pattern
    pairs = F.zip_with(
        F.split(text, pattern, -1),
        F.regexp_extract_all(text, pattern, F.lit(0)),
        lambda gap, hit: F.struct(F.length(gap).alias("gap"), hit.alias("hit")),
    )
    none = F.array().cast("array<struct<start:int,rank:int,end:int,value:string>>")

    def add(seen: Column, pair: Column) -> Column:
        start = seen["at"] + pair["gap"]
        end = start + F.coalesce(F.length(pair["hit"]), F.lit(0))
        span = F.struct(
            start.alias("start"), F.lit(KINDS.index(kind)).alias("rank"), end.alias("end"), pair["hit"].alias("value")
        )
        return F.struct(
            end.alias("at"),
            F.when(pair["hit"].isNull(), seen["spans"]).otherwise(F.concat(seen["spans"], F.array(span))).alias("spans"),
        )

    return F.aggregate(pairs, F.struct(F.lit(0).alias("at"), none.alias("spans")), add)["spans"]


def base_spans(text: Column) -> Column:
    """Spans of the four fixed forms, sorted by start and kind."""
    none = F.array().cast("array<struct<start:int,rank:int,end:int,value:string>>")
    count = lambda span: F.length(_digits(span["value"]))
    emails = F.when(F.contains(text, F.lit("@")), _located(text, EMAIL, "email"))
    ips = F.when(
        text.rlike(r"[0-9]\.[0-9]"),
        F.filter(_located(text, IP, "ip"), lambda s: s["value"].rlike(rf"^{BYTE}(?:\.{BYTE}){{3}}\z")),
    )
    cards = F.when(
        text.rlike(r"[0-9](?:[\x20-]?[0-9]){13}"),
        F.filter(
            _located(text, CARD, "card"),
            lambda s: F.when(count(s).between(14, 19), F.call_function("luhn_check", _digits(s["value"]))).otherwise(False),
        ),
    )
    phones = F.when(
        F.contains(text, F.lit("+")),
        F.filter(_located(text, PHONE, "phone"), lambda s: count(s).between(10, 15)),
    )
    return F.array_sort(F.concat(*[F.coalesce(spans, none) for spans in (emails, ips, cards, phones)]))


def _terms(text: Column) -> Column:
    return F.regexp_extract_all(F.lower(text), F.lit(TERM), F.lit(0))


def disclosing_terms(docs: DataFrame, rule: Disclosure = Disclosure(), text: str = "text") -> DataFrame:
    """(text_key, term, disclosure) for the terms of a text that disclose one of its values to
    at least ``rule.generalise``, estimated over all of ``docs``.

    ``text_key`` is the text's ``xxhash64``: equal texts have equal terms.
    """
    texts = docs.select(F.coalesce(column(text), F.lit("")).alias("text"))
    # Of the four forms only e-mail addresses hold letters; those are no terms.
    prose = F.when(F.contains("text", F.lit("@")), F.regexp_replace("text", EMAIL, " ")).otherwise(F.col("text"))
    terms = F.array_distinct(_terms(prose))
    names = F.array_distinct(F.transform(F.regexp_extract_all(prose, F.lit(NAME), F.lit(0)), F.lower))
    marked = lambda words, named: F.transform(words, lambda w: F.struct(w.alias("term"), F.lit(named).alias("named")))
    mentions = stored(
        texts.withColumn("spans", base_spans(F.col("text")))
        .filter(F.size("spans") > 0)
        .select(
            F.xxhash64("text").alias("text_key"),
            F.array_distinct(F.transform("spans", lambda s: s["value"])).alias("values"),
            F.concat(marked(names, True), marked(F.array_except(terms, names), False)).alias("terms"),
        )
        .groupBy("text_key")
        .agg(F.count("*").alias("copies"), F.first("values").alias("values"), F.first("terms").alias("terms")),
        "mentions",
    )
    if mentions.isEmpty():
        return docs.sparkSession.createDataFrame([], "text_key bigint, term string, disclosure double")
    total = docs.count()
    # Values that stand in the same texts disclose alike.  They are judged as one, so a long
    # list of addresses is not paired with each of its words.
    values = mentions.select("text_key", "copies", F.explode("values").alias("value"))
    alike = stored(
        values.groupBy("value").agg(
            F.sum("copies").alias("n_e"),
            F.bit_xor("text_key").alias("one"),
            F.bit_xor(F.xxhash64("text_key")).alias("two"),
        ),
        "values",
    )
    held = values.join(alike, "value").select("text_key", "one", "two", "n_e").distinct()
    pairs = stored(
        held.join(mentions, "text_key").select("text_key", "one", "two", "n_e", "copies", F.inline("terms")),
        "pairs",
    )
    with_both = pairs.groupBy("one", "two", "n_e", "term").agg(
        F.sum("copies").alias("n_te"), F.count("*").alias("texts"), F.max("named").alias("named")
    )
    with_term = stored(texts.select(F.explode(terms).alias("term")).groupBy("term").agg(F.count("*").alias("n_t")), "terms")
    seen = F.col("texts") * F.col("texts")
    proven = F.when(F.col("named"), seen / (seen + 1)).otherwise(F.pow(F.lit(rule.doubt), 1 / (F.col("texts") + 1)))
    chance = F.col("n_te") / F.col("n_t") * proven
    # A term must at least double the chance that any document holds the value.
    disclosure = F.when(chance >= 2 * F.col("n_e") / total, chance).otherwise(0.0)
    found = stored(
        with_both.join(with_term, "term").select("one", "two", "term", disclosure.alias("disclosure"))
        .filter(F.col("disclosure") >= rule.generalise),
        "disclosures",
    )
    return stored(
        pairs.join(found, ["one", "two", "term"]).groupBy("text_key", "term").agg(F.max("disclosure").alias("disclosure")),
        "text-terms",
    )


def find_personal_data(docs: DataFrame, rule: Disclosure = Disclosure(), text: str = "text") -> DataFrame:
    """``docs`` with ``spans``: start, rank of the kind in ``KINDS``, end and value, by start.

    Null texts have no spans.  A column named ``spans`` is replaced.
    """
    terms = disclosing_terms(docs, rule, text)
    body = F.coalesce(column(text), F.lit(""))
    found = without(docs, ["spans"]).withColumn("spans", base_spans(body))
    if terms.isEmpty():
        return found
    key = F.xxhash64(body)
    either = lambda kept: F.concat(
        F.lit(r"(?iu)(?<![\p{L}\p{N}])(?:"),
        F.array_join(F.array_sort(F.collect_set(F.when(kept, F.col("term")))), "|"),
        F.lit(r")(?![\p{L}\p{N}])"),
    )
    removed = F.col("disclosure") >= rule.remove
    patterns = (
        terms.groupBy(F.col("text_key").alias("__key"))
        .agg(
            F.when(F.count_if(~removed) > 0, either(~removed)).alias("__general"),
            F.when(F.count_if(removed) > 0, either(removed)).alias("__removed"),
        )
    )
    patterns = broadcast_if_small(stored(patterns, "patterns"))
    none = F.array().cast("array<struct<start:int,rank:int,end:int,value:string>>")
    more = [
        F.when(F.col(name).isNotNull(), _located(body, F.col(name), kind)).otherwise(none)
        for name, kind in (("__general", "general"), ("__removed", "removed"))
    ]
    return (
        found.withColumn("__key", key).join(patterns, "__key", "left")
        .withColumn("spans", F.array_sort(F.concat("spans", *more)))
        .drop("__key", "__general", "__removed")
    )


def remove_personal_data(docs: DataFrame, rule: Disclosure = Disclosure(), text: str = "text") -> DataFrame:
    """``docs`` with every span of the text replaced: personal data by the name of its kind in
    brackets, general terms by ``[name]`` or ``[word]``, removed terms by nothing.

    Overlapping spans are replaced as one, by the first.  Null texts stay null.
    """
    # The spans need a column of their own, also where the documents have one of that name.
    own = {c: f"__kept{i}" for i, c in enumerate(docs.columns) if c.lower() == "spans"}
    found = find_personal_data(docs.withColumnsRenamed(own), rule, text)
    body = column(text)
    label = lambda span: (
        F.when(span["rank"] == KINDS.index("removed"), "")
        .when(span["rank"] < 4, F.concat(F.lit("["), F.element_at(F.array(*map(F.lit, KINDS)), span["rank"] + 1), F.lit("]")))
        .when(span["value"].rlike(r"^\p{Lu}"), "[name]")
        .otherwise("[word]")
    )

    def replace(done: Column, span: Column) -> Column:
        gap = F.substring(body, done["at"] + 1, span["start"] - done["at"])
        apart = span["start"] >= done["at"]
        return F.struct(
            F.greatest(done["at"], span["end"]).alias("at"),
            F.when(apart, F.concat(done["text"], gap, label(span))).otherwise(done["text"]).alias("text"),
        )

    start = F.struct(F.lit(0).alias("at"), F.lit("").alias("text"))
    clean = F.aggregate(
        "spans", start, replace, lambda done: F.concat(done["text"], F.substring(body, done["at"] + 1, F.length(body)))
    )
    cleaned = found.withColumn(text, F.when(F.size("spans") > 0, clean).otherwise(body)).drop("spans")
    return cleaned.withColumnsRenamed({new: old for old, new in own.items()}).select(*map(column, docs.columns))


def _count(rank: int) -> Column:
    """How many of a document's spans are of one kind."""
    return F.size(F.filter("spans", lambda span: span["rank"] == rank)).cast("bigint")


def document_personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data in every document: counts by kind, and all spans as kind:start:end."""
    found = find_personal_data(read_table(spark, folder, "documents").select("doc_id", "text"))
    names = F.array(*map(F.lit, KINDS))
    written = lambda spans: F.array_join(
        F.transform(spans, lambda s: F.concat_ws(":", F.element_at(names, s["rank"] + 1), s["start"], s["end"])), ","
    )
    counts = [_count(k).alias(f"n_{KINDS[k]}") for k in range(4)]
    base = F.sha2(written(F.filter("spans", lambda s: s["rank"] < 4)), 256)
    return found.select("doc_id", *counts, base.alias("base_sha256"), written(F.col("spans")).alias("spans"))
