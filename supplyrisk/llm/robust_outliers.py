"""Quality rules: reject texts whose statistics lie far from those of their language and source.

Every text is reduced to counts, the counts to a vector of five transformed
statistics. Per language and source a minimum-covariance-determinant estimate
(centre and covariance of the tightest part of the rows) describes ordinary
texts, so junk cannot widen the estimate that is to expose it. Texts whose
squared Mahalanobis distance exceeds a cutoff are rejected.

Concentration steps are joins and mergeable aggregates over the stored vectors:
no group is ever gathered in one task, however many rows a source holds.

Defined results for odd input: a null text counts as empty; texts with fewer
than ``MIN_WORDS`` words or mostly repeated three-word windows fail the base
rules and stay out of the estimates; a null language or source is a value of its
own; sources with fewer than ``min_rows`` texts are judged together per language,
and those still too few by the estimate of all texts; repeated rows and ids are
judged each by itself; an empty table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from supplyrisk.llm.corpus import WORD, checkpointed, stored, words_of

MIN_WORDS = 50
MIN_ROWS = 100

#: Transformed statistics; per statistic the least spread that counts, so that a
#: statistic that is constant in a group does not reject its first deviation.
STATISTICS = {
    "length": ("ln(1 + n_words)", 0.5),
    "word_length": ("ln(word_chars / n_words)", 0.1),
    "symbols": ("ln(1 + 10 * n_symbols / n_words)", 0.2),
    "capitals": ("ln(1 + 10 * n_capitals / n_words)", 0.2),
    "repeats": ("ln(1 + 10 * n_repeat_words / n_words)", 0.4),
}
DIM = len(STATISTICS)
#: Quantiles of the chi-squared distribution with five degrees of freedom.
CHI2_MEDIAN, CHI2_975 = 4.351, 12.833
#: Squared distance beyond which a text is rejected: the 0.9999 quantile of the same distribution,
#: so that the longer tails of real text statistics stay inside.
CUTOFF = 25.745
#: Share of a group that a concentration step keeps.
CORE = 0.75
#: The group of all texts.
ALL_TEXTS = 0
STARTS = ("median", "classical", "clipped")
STEPS = 3
#: Estimates that are sent to every task, at 300 bytes each; more of them meet the vectors in a shuffle.
SENT_ESTIMATES = 50_000


def text_counts(docs: DataFrame) -> DataFrame:
    """One row of counts per document, computed inside its row: nothing is exploded or shuffled."""
    cut = docs.select("doc_id", "lang", "source", F.coalesce("text", F.lit("")).alias("text")).select(
        "doc_id",
        "lang",
        "source",
        words_of(F.col("text")).alias("words"),
        F.expr(f"filter(split(text, '\\n', -1), l -> l rlike r'{WORD}')").alias("lines"),
        F.expr("CAST(regexp_count(text, '[#*$%&|<>]') AS BIGINT)").alias("n_symbols"),
        F.expr("CAST(regexp_count(text, '[A-Z]') AS BIGINT)").alias("n_capitals"),
    )
    hashed = cut.select(
        "doc_id",
        "lang",
        "source",
        F.expr("CAST(size(words) AS BIGINT)").alias("n_words"),
        F.expr("CAST(length(array_join(words, '')) AS BIGINT)").alias("word_chars"),
        "n_symbols",
        F.expr("CAST(size(lines) - size(array_distinct(lines)) AS BIGINT)").alias("n_dup_lines"),
        "n_capitals",
        F.expr(
            "CASE WHEN size(words) < 4 THEN array() ELSE transform(slice(words, 1, size(words) - 2), "
            "(w, i) -> xxhash64(w, words[i + 1], words[i + 2])) END"
        ).alias("windows"),
    )
    # Hash prefix and position share one long, so a sort of plain longs tells most three-word windows
    # apart; only those whose prefix occurs twice are compared by their full hash.
    packed = hashed.select(
        "*", F.expr("sort_array(transform(windows, (h, i) -> (h & 9223372036837998592L) | i))").alias("packed")
    )
    alike = packed.select(
        "*",
        F.expr(
            "sort_array(transform(filter(packed, (x, k) -> x - get(packed, k - 1) < 16777216L "
            "OR get(packed, k + 1) - x < 16777216L), "
            "x -> struct(windows[CAST(x & 16777215L AS INT)] AS h, CAST(x & 16777215L AS INT) AS i)))"
        ).alias("alike"),
    ).drop("windows", "packed")
    repeated = alike.withColumn(
        "repeated",
        F.expr(
            "sort_array(transform(filter(alike, (x, k) -> x.h = get(alike, k - 1).h OR x.h = get(alike, k + 1).h), x -> x.i))"
        ),
    )
    covered = F.expr(
        "aggregate(repeated, struct(-3 AS last, 0L AS n), "
        "(s, i) -> struct(i AS last, s.n + least(3, i - s.last) AS n), s -> s.n)"
    )
    return repeated.withColumn("n_repeat_words", covered).drop("alike", "repeated")


def _square(i: int, j: int) -> str:
    return f"q{max(i, j)}{min(i, j)}"


def _sums(values: list[str]) -> list:
    """Mergeable sums that give the mean and covariance of ``values``."""
    means = [F.expr(f"avg({v})").alias(f"m{i}") for i, v in enumerate(values)]
    squares = [
        F.expr(f"covar_pop({values[i]}, {values[j]})").alias(_square(i, j)) for i in range(DIM) for j in range(i + 1)
    ]
    return [*means, *squares]


def _factored(estimates: DataFrame) -> DataFrame:
    """Replace covariances by their Cholesky factor ``l<row><column>`` and its log-determinant."""
    floors = [floor for _, floor in STATISTICS.values()]
    for j in range(DIM):
        below = "".join(f" - l{j}{k} * l{j}{k}" for k in range(j))
        estimates = estimates.withColumn(f"l{j}{j}", F.expr(f"sqrt(greatest({_square(j, j)} + {floors[j] ** 2}{below}, 1e-9))"))
        rest = {
            f"l{i}{j}": F.expr(f"({_square(i, j)}" + "".join(f" - l{i}{k} * l{j}{k}" for k in range(j)) + f") / l{j}{j}")
            for i in range(j + 1, DIM)
        }
        if rest:
            estimates = estimates.withColumns(rest)
    spread = " + ".join(f"ln(l{j}{j})" for j in range(DIM))
    return estimates.withColumn("spread", F.expr(spread)).drop(*[_square(i, j) for i in range(DIM) for j in range(i + 1)])


def _with_distance(rows: DataFrame) -> DataFrame:
    """Squared Mahalanobis distance of ``x0..`` from the estimate columns, by forward substitution."""
    for i in range(DIM):
        known = "".join(f" - l{i}{k} * z{k}" for k in range(i))
        rows = rows.withColumn(f"z{i}", F.expr(f"(x{i} - m{i}{known}) / l{i}{i}"))
    return rows.withColumn("d2", F.expr(" + ".join(f"z{i} * z{i}" for i in range(DIM))))


ESTIMATE = [*[f"m{i}" for i in range(DIM)], *[f"l{i}{j}" for i in range(DIM) for j in range(i + 1)]]
VECTOR = [f"x{i}" for i in range(DIM)]


def _concentrated(
    vectors: DataFrame, estimates: DataFrame, keys: list[str], quantile: float, factor: float | None, side: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Estimates from the rows nearest to the given ones.

    Kept are rows up to the ``quantile`` of distances of their group, times
    ``factor`` where the quantile only sets the scale.
    """
    limits = (
        _with_distance(vectors.join(side(estimates.select(*keys, *ESTIMATE)), "group"))
        .groupBy(*keys)
        .agg(F.expr(f"percentile_approx(d2, {quantile})").alias("limit"), *[F.first(c).alias(c) for c in ESTIMATE])
    )
    near = _with_distance(vectors.join(side(limits), "group")).where(F.col("d2") <= F.col("limit") * (factor or 1.0))
    return _factored(near.groupBy(*keys).agg(*_sums(VECTOR)))


def _starting_estimates(vectors: DataFrame, side: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """Three deterministic starts per group: medians with quartile spreads, plain moments, moments of clipped rows."""
    quartiles = vectors.groupBy("group").agg(
        *[F.expr(f"percentile_approx({x}, array(0.25D, 0.5D, 0.75D))").alias(f"quartiles{i}") for i, x in enumerate(VECTOR)]
    )
    clipped = [
        f"greatest(least(x{i}, quartiles{i}[1] + 2 * (quartiles{i}[2] - quartiles{i}[0])), "
        f"quartiles{i}[1] - 2 * (quartiles{i}[2] - quartiles{i}[0]))"
        for i in range(DIM)
    ]
    together = vectors.join(side(quartiles), "group").withColumn("start", F.explode(F.array(*map(F.lit, STARTS))))
    values = [f"IF(start = 'clipped', {clipped[i]}, x{i})" for i in range(DIM)]
    moments = together.groupBy("group", "start").agg(
        *_sums(values), *[F.first(f"quartiles{i}").alias(f"quartiles{i}") for i in range(DIM)]
    )
    median = {f"m{i}": F.expr(f"IF(start = 'median', quartiles{i}[1], m{i})") for i in range(DIM)}
    spreads = {
        _square(i, j): F.expr(
            f"IF(start = 'median', {f'pow((quartiles{i}[2] - quartiles{i}[0]) / 1.349, 2)' if i == j else '0D'}, {_square(i, j)})"
        )
        for i in range(DIM)
        for j in range(i + 1)
    }
    return _factored(moments.withColumns(median | spreads))


def robust_estimates(vectors: DataFrame, side: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """Centre and factored covariance per ``group``: the tightest of three concentrated starts, reweighted once.

    ``side`` marks a table of one row per group and start for the joins with the vectors.
    """
    estimates = checkpointed(_starting_estimates(vectors, side))
    for _ in range(STEPS):
        estimates = checkpointed(_concentrated(vectors, estimates, ["group", "start"], CORE, None, side))
    tightest = estimates.groupBy("group").agg(
        F.expr(f"min_by(struct({', '.join(ESTIMATE)}), struct(spread, start))").alias("e")
    ).select("group", "e.*")
    return checkpointed(_concentrated(vectors, tightest, ["group"], 0.5, CHI2_975 / CHI2_MEDIAN, side))


def text_groups(sizes: DataFrame, min_rows: int) -> DataFrame:
    """The group that judges each language and source of ``sizes``: its own, the small sources of its language, or all texts."""
    rest = f"sum(IF(n < {min_rows}, n, 0)) OVER (PARTITION BY lang)"
    own = "xxhash64(1, lang IS NULL, lang, source IS NULL, source)"
    group = f"CASE WHEN n >= {min_rows} THEN {own} WHEN {rest} >= {min_rows} THEN xxhash64(2, lang IS NULL, lang) ELSE {ALL_TEXTS} END"
    return sizes.select(F.col("lang").alias("g_lang"), F.col("source").alias("g_source"), F.expr(group).alias("group"))


def judge_texts(docs: DataFrame, min_rows: int = MIN_ROWS, cutoff: float = CUTOFF) -> DataFrame:
    """One row per document: its counts, ``base_failed``, the squared distance and the verdict ``kept``."""
    counts = stored(
        text_counts(docs)
        .withColumn("base_failed", F.expr(f"n_words < {MIN_WORDS} OR 100 * n_repeat_words > 50 * n_words"))
        .withColumn("row_key", F.monotonically_increasing_id()),
        "text_counts",
    )
    good = counts.where("NOT base_failed")
    groups = checkpointed(text_groups(good.groupBy("lang", "source").agg(F.count("*").alias("n")), min_rows))
    few = groups.count() * len(STARTS) <= SENT_ESTIMATES
    side = F.broadcast if few else lambda frame: frame
    named = [F.expr(f"CAST({formula} AS DOUBLE)").alias(f"x{i}") for i, (formula, _) in enumerate(STATISTICS.values())]
    judged = stored(
        good.join(side(groups), F.expr("lang <=> g_lang AND source <=> g_source")).select("row_key", "group", *named), "text_vectors"
    )
    vectors = judged
    if not groups.where(F.col("group") == ALL_TEXTS).isEmpty():
        vectors = judged.union(judged.where(F.col("group") != ALL_TEXTS).withColumn("group", F.lit(ALL_TEXTS).cast("long")))
    estimates = robust_estimates(vectors, side)
    scales = (
        _with_distance(vectors.join(side(estimates), "group"))
        .groupBy("group")
        .agg(F.expr("percentile_approx(d2, 0.5)").alias("middle"), *[F.first(c).alias(c) for c in ESTIMATE])
    )
    distances = _with_distance(judged.join(side(scales), "group")).select(
        "row_key", F.expr(f"d2 * {CHI2_MEDIAN} / greatest(middle, {CHI2_MEDIAN})").alias("distance2")
    )
    return counts.join(distances, "row_key", "left").drop("row_key").withColumn(
        "kept", F.expr(f"NOT base_failed AND coalesce(distance2 <= {cutoff}, true)")
    )
