"""Quality rules: fixed limits on a text's statistics, then robust multivariate outliers.

Each text is described by a vector of transformed statistics.  Per language and source, the
minimum covariance determinant (MCD) estimate finds the centre and scatter of the
``CORE`` share of documents that lie closest together, so junk does not bend the yardstick
it is measured with.  Documents far from the centre in Mahalanobis distance are rejected.

Everything is DataFrame expressions.  A concentration step is two aggregations per group:
the distance within which the core lies, and the core's mean and covariance.  Mahalanobis
distances come from a Cholesky factor written as columns.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.llm.common import column, read_table, stored, without

BLANK = r"[\x20\x09-\x0D]"
BLANKS = " \t\n\x0b\x0c\r"
SYMBOLS = r"[^#*$%&|<>]+"

COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
VECTOR = ["x0", "x1", "x2", "x3"]
# Spread below which a statistic never counts as unusual, in the order of VECTOR: about what
# chance moves in a text of 50 words.  Each leaves room for a statistic to be far off by itself
# where the base rules pass; with the last, 40 % repeated words are, however short the text.
LEAST_SPREAD = [0.04, 0.06, 0.1, 0.034]
CORE = 0.75
STEPS = 3
# Median of the chi-square distribution with four degrees of freedom, and the point that
# one in a million of its values exceeds.
CHI2_MEDIAN, CHI2_FAR = 3.357, 33.4
GROUP_ROWS = 100


def text_counts(docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` with the counts named in ``COUNTS``; a null text counts as an empty one."""
    body = F.coalesce(column(text), F.lit(""))
    inner = F.btrim(body, F.lit(BLANKS))
    df = without(docs, [*COUNTS, "__words", "__windows", "__sorted"]).withColumns(
        {
            "__words": F.when(inner == "", F.array().cast("array<string>")).otherwise(
                F.split(inner, BLANK + "+")
            ),
            "n_symbols": F.length(F.regexp_replace(body, SYMBOLS, "")).cast("bigint"),
            "__lines": F.filter(F.split(body, "\n"), lambda line: F.btrim(line, F.lit(BLANKS)) != ""),
        }
    )
    words = F.col("__words")
    windows = F.transform(words, lambda w, i: F.xxhash64(w, F.get(words, i + 1), F.get(words, i + 2)))
    df = df.withColumns(
        {
            "n_words": F.size(words).cast("bigint"),
            "word_chars": F.length(F.array_join(words, "")).cast("bigint"),
            "n_dup_lines": (F.size("__lines") - F.size(F.array_distinct("__lines"))).cast("bigint"),
            "__windows": F.slice(windows, 1, F.greatest(F.size(words) - 2, F.lit(0))),
        }
    )
    # Only texts with a repeated window need its positions: equal windows are neighbours
    # once sorted by hash.
    hashes = F.col("__windows")
    by_hash = F.array_sort(F.transform(hashes, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
    df = df.withColumn("__sorted", F.when(F.size(F.array_distinct(hashes)) < F.size(hashes), by_hash))
    ranked = F.col("__sorted")
    repeated = F.transform(
        ranked,
        lambda w, k: F.when(
            F.coalesce(w["h"] == F.get(ranked, k + 1)["h"], F.lit(False))
            | F.coalesce(w["h"] == F.get(ranked, k - 1)["h"], F.lit(False)),
            w["i"],
        ),
    )
    covered = F.aggregate(
        F.array_sort(F.array_compact(repeated)),
        F.struct(F.lit(0).alias("words"), F.lit(-3).alias("last")),
        lambda seen, at: F.struct(
            (seen["words"] + F.least(F.lit(3), at - seen["last"])).alias("words"), at.alias("last")
        ),
    )
    df = df.withColumn("n_repeat_words", F.coalesce(covered["words"], F.lit(0)).cast("bigint"))
    return df.drop("__words", "__windows", "__sorted", "__lines")


def base_failed(min_words: int = 50, max_repeat_percent: int = 50) -> Column:
    """The fixed rules: too few words, or too many of them in repeated three-word windows."""
    return (F.col("n_words") < min_words) | (
        100 * F.col("n_repeat_words") > max_repeat_percent * F.col("n_words")
    )


def _vector() -> dict[str, Column]:
    """Transformed statistics.  Fifty average words are added to a text's own, so that a
    short text is not unusual by chance."""
    words = F.col("n_words") + 50
    return {
        "x0": F.log((F.col("word_chars") + 250) / words),
        "x1": F.sqrt(F.col("n_symbols") / words),
        "x2": F.sqrt(F.col("n_dup_lines") / words),
        "x3": F.col("n_repeat_words") / words,
    }


def _distance() -> Column:
    """Squared Mahalanobis distance, by forward substitution with the factor's columns."""
    solved: list[Column] = []
    for i, x in enumerate(VECTOR):
        rest = F.col(x) - F.col(f"mean{i}")
        for j in range(i):
            rest = rest - F.col(f"l{i}{j}") * solved[j]
        solved.append(rest / F.col(f"l{i}{i}"))
    return sum((z * z for z in solved[1:]), solved[0] * solved[0])


def _factor(fits: DataFrame) -> DataFrame:
    """Cholesky factor of each row's covariance columns, and the log of its determinant."""
    size = range(len(VECTOR))
    for i in size:
        for j in range(i + 1):
            rest = F.col(f"c{i}{j}") - sum((F.col(f"l{i}{k}") * F.col(f"l{j}{k}") for k in range(j)), F.lit(0.0))
            # A diagonal entry stays above the spread that always counts as usual.
            value = F.sqrt(F.greatest(rest, F.lit(LEAST_SPREAD[i] ** 2))) if i == j else rest / F.col(f"l{j}{j}")
            fits = fits.withColumn(f"l{i}{j}", value)
    return fits.withColumn("log_det", 2 * sum((F.log(f"l{i}{i}") for i in size), F.lit(0.0))).drop(
        *[f"c{i}{j}" for i in size for j in range(i + 1)]
    )


def _core_fit(rows: DataFrame) -> DataFrame:
    """Per group and start: mean and factor of the ``CORE`` share with the least ``d``."""
    near = rows.groupBy("group", "start").agg(F.percentile_approx("d", CORE, 1000).alias("reach"))
    core = rows.join(near, ["group", "start"]).filter("d <= reach")
    moments = [F.avg(x).alias(f"mean{i}") for i, x in enumerate(VECTOR)] + [
        F.covar_pop(VECTOR[i], VECTOR[j]).alias(f"c{i}{j}") for i in range(len(VECTOR)) for j in range(i + 1)
    ]
    return _factor(core.groupBy("group", "start").agg(*moments))


def robust_fits(rows: DataFrame) -> DataFrame:
    """MCD estimate of every ``group`` of ``rows``: mean, Cholesky factor and scale.

    Two starts rank the documents by their distance from the group's medians, one by the
    sum of the squares and one by the largest.  Each is concentrated ``STEPS`` times, and
    the one with the smaller determinant is taken.
    """
    medians = rows.groupBy("group").agg(
        *[F.percentile_approx(x, 0.5, 1000).alias(f"m{i}") for i, x in enumerate(VECTOR)]
    )
    off = [F.pow((F.col(x) - F.col(f"m{i}")) / LEAST_SPREAD[i], 2) for i, x in enumerate(VECTOR)]
    starts = F.posexplode(F.array(sum(off[1:], off[0]), F.greatest(*off))).alias("start", "d")
    state = rows.join(medians, "group").select("group", *VECTOR, starts)
    for _ in range(STEPS):
        fits = stored(_core_fit(state), "core")
        state = rows.join(fits, "group").select("group", *VECTOR, "start", _distance().alias("d"))
    best = fits.groupBy("group").agg(F.min_by("start", F.struct("log_det", "start")).alias("start"))
    fits = fits.join(best, ["group", "start"])
    # The core understates the scatter: distances are scaled to the median they should have.
    scale = (
        rows.join(fits, "group").groupBy("group")
        .agg((F.percentile_approx(_distance(), 0.5, 1000) / CHI2_MEDIAN).alias("scale"))
    )
    return fits.join(scale, "group").withColumn("scale", F.greatest("scale", F.lit(1.0))).drop("start", "log_det")


def apply_quality_rules(
    docs: DataFrame, by: tuple[str, ...] = ("lang", "source"), text: str = "text", far: float = CHI2_FAR
) -> DataFrame:
    """``docs`` with the text's counts, ``base_failed``, ``distance`` and ``kept``.

    ``distance`` is the squared robust distance from the documents that share the values of
    ``by``, nulls being a value like any other; it is null where the base rules fail, and such
    documents do not enter the estimates.  Documents of a group of fewer than ``GROUP_ROWS`` are
    measured against all that share the first value of ``by``, however few: languages differ too
    much to be a yardstick for one another.  The text itself is dropped; columns named like an
    added one are replaced.
    """
    docs = without(docs, [*COUNTS, "base_failed", "distance", "kept"])
    key = lambda names: F.xxhash64(*[part for c in names for part in (column(c).isNull(), column(c))])
    keyed = docs.withColumns({"__key": key(by), "__wide": key(by[:1])})
    # The documents' own columns are renamed, so that none clashes with those of the estimates.
    own_names = {c: f"__own{i}" for i, c in enumerate(docs.columns) if c != text}
    counted = without(text_counts(keyed.withColumnsRenamed(own_names), text), [text])
    rows = stored(counted.withColumn("base_failed", base_failed()), "counts")
    passed = rows.filter("not base_failed")
    sizes = stored(passed.groupBy("__key", "__wide").agg(F.count("*").alias("size")), "sizes")
    large, small = sizes.filter(F.col("size") >= GROUP_ROWS), sizes.filter(F.col("size") < GROUP_ROWS)
    own = large.select("__key", F.col("__key").alias("group"))
    wide = sizes.join(small.select("__wide").distinct(), "__wide", "left_semi").select("__key", F.col("__wide").alias("group"))
    vectors = passed.join(own.union(wide), "__key").select("group", *[x.alias(n) for n, x in _vector().items()])
    rows = rows.join(own, "__key", "left").withColumn("group", F.coalesce("group", "__wide"))
    fits = stored(robust_fits(stored(vectors, "vectors")), "fits")
    return (
        rows.withColumns(_vector()).join(fits, "group", "left")
        .withColumn("distance", F.when(~F.col("base_failed"), _distance() / F.col("scale")))
        .withColumn("kept", F.coalesce(F.col("distance") <= far, F.lit(False)))
        .drop("group", "__key", "__wide", *VECTOR, *[c for c in fits.columns if c != "group"])
        .withColumnsRenamed({new: old for old, new in own_names.items()})
    )


def document_quality_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Text counts of every document, whether the base rules reject it, and whether it is kept."""
    docs = read_table(spark, folder, "documents").select("doc_id", "lang", "source", "text")
    return apply_quality_rules(docs).select("doc_id", *COUNTS, "base_failed", "kept", "distance")
