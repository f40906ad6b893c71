"""Quality rules: base rules, then robust multivariate outliers.

Each document is described by five transformed statistics: mean word length,
symbols per word, repeated lines, repeated passages and words said twice in a row. For every language and
source a minimum-covariance-determinant estimate describes ordinary documents:
starting from medians, each step keeps the three quarters of documents nearest to
the estimate and fits mean and covariance to them, which never raises the
determinant. Documents far from their group by Mahalanobis distance are rejected.

Everything is built-in column functions. A step is one aggregation into bins of
distance, so a group of any size meets as a few partial sums, never as rows.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillroll.llm.scratch import Scratch

WORD = r"[^\x20\x09-\x0D]++"
SYMBOL = r"[#*$%&|<>]"
STATS = ["x0", "x1", "x2", "x3", "x4"]
#: Least standard deviation of each statistic: differences below it are never odd.
LEAST_SPREAD = [0.08, 0.5, 0.12, 0.12, 0.08]
NEAREST = 0.75
#: Makes the covariance of the nearest 75 % consistent for five normal variables.
CONSISTENCY = 1.412
#: Squared distance; five normal variables exceed it once in some 10**10 cases.
CUTOFF = 56.0
STEPS = 3
#: Documents at which a group's own estimate weighs as much as that of the wider group.
EVEN_WEIGHT = 200


def let(value: Column, use: Callable[[Column], Column]) -> Column:
    """`use(value)` with the value computed once, also inside lambdas of `use`."""
    return F.element_at(F.transform(F.array(value), use), 1)


def repeated_words(words: Column, window: int = 8) -> Column:
    """Words covered by runs of `window` words that occur at least twice among `words`."""

    def covered(places: Column) -> Column:
        gaps = F.transform(
            places, lambda p, i: F.least(F.lit(window), F.coalesce(F.get(places, i + 1) - p, F.lit(window)))
        )
        return F.aggregate(gaps, F.lit(0), lambda a, b: a + b)

    def repeats(sorted_runs: Column) -> Column:
        def again(x, i):
            same = [F.get(sorted_runs, i + k)["hash"].eqNullSafe(x["hash"]) for k in (-1, 1)]
            return F.when(same[0] | same[1], x["at"])

        return let(F.array_sort(F.array_compact(F.transform(sorted_runs, again))), covered)

    def search(runs: Column) -> Column:
        placed = F.transform(runs, lambda x, i: F.struct(x.alias("hash"), i.alias("at")))
        return F.when(F.size(F.array_distinct(runs)) == F.size(runs), 0).otherwise(let(F.sort_array(placed), repeats))

    def hashed(hashes: Column) -> Column:
        starts = F.sequence(F.lit(1), F.size(hashes) - (window - 1))
        return let(F.transform(starts, lambda i: F.xxhash64(F.slice(hashes, i, window))), search)

    return F.when(F.size(words) > window, let(F.transform(words, lambda w: F.xxhash64(w)), hashed)).otherwise(0)


def text_statistics(docs: DataFrame) -> DataFrame:
    """doc_id, lang, source and base statistics of each text; a null text counts as empty."""
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda line: F.length(F.trim(F.translate(line, "\t\x0b\x0c\r", "    "))) > 0)

    def measure(words: Column) -> Column:
        return F.struct(
            F.size(words).cast("long").alias("n_words"),
            F.length(F.array_join(words, "")).cast("long").alias("word_chars"),
            repeated_words(words).cast("long").alias("n_repeat_words"),
            F.size(F.filter(words, lambda word, i: F.get(words, i - 1) == word)).cast("long").alias("n_again"),
        )

    measured = docs.select(
        F.col("doc_id"),
        F.col("lang").cast("string").alias("lang"),
        F.col("source").cast("string").alias("source"),
        let(F.regexp_extract_all(text, F.lit(WORD), F.lit(0)), measure).alias("m"),
        F.regexp_count(text, F.lit(SYMBOL)).cast("long").alias("n_symbols"),
        let(lines, lambda x: F.struct(F.size(x).alias("n"), (F.size(x) - F.size(F.array_distinct(x))).cast("long").alias("dup"))).alias("l"),
    )
    return measured.select(
        "doc_id", "lang", "source", "m.n_words", "m.word_chars", "n_symbols", F.col("l.dup").alias("n_dup_lines"), "m.n_repeat_words", "m.n_again", F.col("l.n").alias("n_lines")
    )


def _groups() -> list[Column]:
    """Numbers of a document's groups: its language and source, its language, all documents."""
    lang, source = ([F.isnull(c), F.col(c)] for c in ("lang", "source"))
    return [F.xxhash64(*lang, *source), F.xxhash64(*lang), F.lit(0).cast("long")]


def _distance(means: list[Column]) -> Column:
    """Squared Mahalanobis distance of the statistics, by Cholesky factors kept in columns low_i_j."""
    solved: list[Column] = []
    for i, mean in enumerate(means):
        rest = F.col(STATS[i]) - mean
        for j in range(i):
            rest = rest - F.col(f"low_{i}_{j}") * solved[j]
        solved.append(rest / F.col(f"low_{i}_{i}"))
    return sum((x * x for x in solved[1:]), solved[0] * solved[0])


def _factors(estimate: DataFrame) -> DataFrame:
    """Replace covariances cov_i_j by the factors low_i_j, column by column."""
    for i in range(len(STATS)):
        for j in range(i + 1):
            rest = F.col(f"cov_{i}_{j}")
            for k in range(j):
                rest = rest - F.col(f"low_{i}_{k}") * F.col(f"low_{j}_{k}")
            value = F.sqrt(F.greatest(rest, F.lit(LEAST_SPREAD[i] ** 2))) if i == j else rest / F.col(f"low_{j}_{j}")
            estimate = estimate.withColumn(f"low_{i}_{j}", value)
    lows = [f"low_{i}_{j}" for i in range(len(STATS)) for j in range(i + 1)]
    return estimate.select(F.col("group").alias("of_group"), *[f"mean_{i}" for i in range(len(STATS))], *lows)


def _first_estimate(stats: DataFrame) -> DataFrame:
    """Medians and quartile spreads of each group, from counts of rounded values."""
    pairs = F.explode(F.array(*[F.struct(F.lit(i).alias("k"), F.round(x, 2).alias("v")) for i, x in enumerate(STATS)]))
    counts = stats.select("group", pairs.alias("p")).groupBy("group", "p.k", "p.v").agg(F.count("*").alias("n"))
    values = Window.partitionBy("group", "k")
    ranked = counts.withColumn("upto", F.sum("n").over(values.orderBy("v"))).withColumn("all", F.sum("n").over(values))
    quartiles = [F.min(F.when(F.col("upto") >= q * F.col("all"), F.col("v"))) for q in (0.25, 0.5, 0.75)]
    each = ranked.groupBy("group", "k").agg(quartiles[1].alias("mid"), ((quartiles[2] - quartiles[0]) / 1.349).alias("spread"))
    zero = [F.lit(0.0).alias(f"cov_{i}_{j}") for i in range(len(STATS)) for j in range(i)]
    columns = [F.max(F.when(F.col("k") == i, F.col("mid"))).alias(f"mean_{i}") for i in range(len(STATS))]
    columns += [F.max(F.when(F.col("k") == i, F.col("spread") ** 2)).alias(f"cov_{i}_{i}") for i in range(len(STATS))]
    return _factors(each.groupBy("group").agg(*columns).select("*", *zero))


def _with_distance(stats: DataFrame, estimate: DataFrame) -> DataFrame:
    joined = stats.join(estimate, F.col("group") == F.col("of_group"))
    return joined.withColumn("distance", _distance([F.col(f"mean_{i}") for i in range(len(STATS))]))


def _next_estimate(stats: DataFrame, estimate: DataFrame) -> DataFrame:
    """Size of each group, and mean and covariance of its nearest documents."""
    bins = F.floor(16 * F.log2(F.col("distance") + 0.01)).alias("bin")
    size = range(len(STATS))
    sums = [F.sum(STATS[i]).alias(f"s_{i}") for i in size]
    sums += [F.sum(F.col(STATS[i]) * F.col(STATS[j])).alias(f"s_{i}_{j}") for i in size for j in range(i + 1)]
    near = _with_distance(stats, estimate).groupBy("group", bins).agg(F.count("*").alias("n"), *sums)
    group = Window.partitionBy("group")
    before = F.sum("n").over(group.orderBy("bin")) - F.col("n")
    near = near.withColumn("before", before).withColumn("all", F.sum("n").over(group)).where(F.col("before") < NEAREST * F.col("all"))
    total = near.groupBy("group").agg(F.max("all").alias("size"), *[F.sum(c).alias(c) for c in near.columns if c == "n" or c.startswith("s_")])
    means = [(F.col(f"s_{i}") / F.col("n")).alias(f"mean_{i}") for i in size]
    covs = [
        (CONSISTENCY * (F.col(f"s_{i}_{j}") / F.col("n") - F.col(f"s_{i}") * F.col(f"s_{j}") / F.col("n") ** 2)).alias(f"cov_{i}_{j}")
        for i in size
        for j in range(i + 1)
    ]
    return total.select("group", "size", *means, *covs)


def _shrunk(groups: DataFrame, moments: DataFrame) -> DataFrame:
    """Estimate of each language and source, drawn to its language's and that to the one of all, the more the smaller it is."""
    values = [c for c in moments.columns if c not in ("group", "size")]
    for level in ("group", "wider", "widest"):
        own = moments.select(F.col("group").alias("of_group"), *[F.col(c).alias(f"{level}_{c}") for c in ["size", *values]])
        groups = groups.join(own, F.col(level) == F.col("of_group")).drop("of_group")

    def between(narrow: Column, wide: Column, size: str) -> Column:
        return (F.col(size) * narrow + EVEN_WEIGHT * wide) / (F.col(size) + EVEN_WEIGHT)

    def shrunk(c: str) -> Column:
        wide = between(F.col(f"wider_{c}"), F.col(f"widest_{c}"), "wider_size")
        return between(F.col(f"group_{c}"), wide, "group_size").alias(c)

    return _factors(groups.select("group", *map(shrunk, values)))


def quality_verdicts(docs: DataFrame, cutoff: float = CUTOFF) -> DataFrame:
    """Statistics of each document and whether it stays.

    `docs` needs doc_id, lang, source and text; other columns are ignored. Words are
    runs of characters other than ASCII white space. A document fails the base rules
    with under 20 words, as null and empty texts do, or with over 30 % of its words in
    repeated runs of eight. The others are judged within their language and source,
    where null is a value of its own; the fewer documents these have, the more the
    language's estimate counts.

    Returns, per input row: doc_id, n_words, word_chars, n_symbols, n_dup_lines,
    n_repeat_words, base_failed, distance (null if base_failed) and kept.
    """
    scratch = Scratch(docs.sparkSession, "quality")
    words = F.col("n_words")
    failed = (words < 20) | (100 * F.col("n_repeat_words") > 30 * words)
    rows = scratch.save("statistics", text_statistics(docs).withColumn("base_failed", failed))
    values = [
        F.log(F.col("word_chars") / words),
        F.log1p(100 * F.col("n_symbols") / words),
        F.sqrt(F.col("n_dup_lines") / F.col("n_lines")),
        F.sqrt(F.col("n_repeat_words") / words),
        F.sqrt(F.col("n_again") / words),
    ]
    passed = rows.where("not base_failed")
    base = ["doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed"]
    levels = [g.alias(name) for g, name in zip(_groups(), ("group", "wider", "widest"))]
    passed = scratch.save("passed", passed.select(*base, *levels, *[v.alias(x) for v, x in zip(values, STATS)]))
    members = passed.select(F.explode(F.array("group", "wider", "widest")).alias("group"), *STATS)
    estimate = scratch.save("estimate-0", _first_estimate(members))
    for step in range(1, STEPS + 1):
        moments = scratch.save(f"moments-{step}", _next_estimate(members, estimate))
        estimate = _factors(moments)
    groups = passed.select("group", "wider", "widest").distinct()
    estimate = scratch.save("estimate", _shrunk(groups, moments))
    judged = _with_distance(passed, estimate).select(*base, "distance")
    judged = judged.union(rows.where("base_failed").select(*base, F.lit(None).cast("double")))
    return judged.withColumn("kept", ~F.col("base_failed") & (F.coalesce("distance", F.lit(0.0)) <= cutoff))
