"""Quality rules for texts: fixed limits, and robust outliers among comparable texts.

Every text gets a few counts.  Beyond fixed limits on them, texts are compared
with others of their language and source: a minimum-covariance-determinant
estimate (the mean and covariance of the most central share of a group, found
by repeated concentration steps) gives each text a Mahalanobis distance that
the outliers themselves cannot hide, and far texts are rejected.  The fewer
texts a group has, the more its estimate leans on that of its language, and
that on the one of all texts.  All of it is DataFrame expressions; only counts,
never texts, are shuffled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pulseboard.operators.sizing import broadcast_if_small
from pulseboard.sources.storage import ensure_lineage_checkpoints

SPACE = r"[\x20\x09-\x0D]"
WORD = r"[^\x20\x09-\x0D]+"
WINDOW = 8
MIN_WORDS = 20
MAX_REPEAT_PERCENT = 30

#: Share of a group that the estimate rests on, and its concentration steps.
CENTRAL_SHARE = 0.75
STEPS = 3
#: Texts of a group at which its own estimate weighs as much as that of the wider one.
EVEN_WEIGHT = 100
#: Most groups whose estimates are shipped to every task.
GROUPS_BROADCAST_ROWS = 100_000
#: Squared distance at which a text is an outlier; 99.9999% of normal rows lie within 33.
FAR = 60.0
#: Least standard deviation of each statistic, for groups in which it hardly varies.
SPREAD = {"word_length": 0.25, "symbol_rate": 0.08, "line_rate": 0.08, "repeat_rate": 0.08}
#: Median of the chi-squared distribution with as many degrees as there are statistics.
CHI_MEDIAN = 3.3567
STATISTICS = list(SPREAD)


def measure(docs: DataFrame) -> DataFrame:
    """``docs`` with the counts of each text; a null or empty text has zeros.

    New columns: ``n_words``, ``word_chars`` (code points in words),
    ``n_symbols`` (of ``#*$%&|<>``), ``n_dup_lines`` (lines with a word that
    equal an earlier line) and ``n_repeat_words`` (words in eight-word windows
    found twice or more in the text).  Columns of these names are replaced.
    """
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD))
    out = docs.withColumn("_words", F.array_remove(F.split(text, SPACE + "+"), ""))
    out = out.withColumns({
        "n_words": F.size("_words").cast("long"),
        "word_chars": F.length(F.array_join("_words", "")).cast("long"),
        "n_symbols": F.regexp_count(text, F.lit(r"[#*$%&|<>]")).cast("long"),
        "n_dup_lines": (F.size(lines) - F.size(F.array_distinct(lines))).cast("long"),
        "_hashes": F.transform("_words", lambda word: F.xxhash64(word)),
    })
    out = out.withColumn("_windows", F.when(F.size("_hashes") >= WINDOW, F.transform(
        F.sequence(F.lit(1), F.size("_hashes") - (WINDOW - 1)), lambda i: F.xxhash64(F.slice("_hashes", i, WINDOW)))))
    # Only texts that repeat a window have theirs sorted, each beside its equals.
    out = out.withColumn("_sorted", F.when(
        F.size(F.array_distinct("_windows")) < F.size("_windows"),
        F.sort_array(F.transform("_windows", lambda h, i: F.struct(h.alias("h"), i.alias("i"))))))

    def same(i: Column, j: Column) -> Column:
        return F.coalesce(F.get("_sorted", i)["h"] == F.get("_sorted", j)["h"], F.lit(False))

    starts = F.transform(F.filter("_sorted", lambda x, i: same(i, i - 1) | same(i, i + 1)), lambda x: x["i"])
    covered = F.aggregate(
        F.sort_array(starts), F.struct(F.lit(0).alias("n"), F.lit(-WINDOW).alias("last")),
        lambda seen, i: F.struct((seen["n"] + F.least(F.lit(WINDOW), i - seen["last"])).alias("n"), i.alias("last")),
        lambda seen: seen["n"].cast("long"))
    return out.withColumn("n_repeat_words", F.coalesce(covered, F.lit(0)).cast("long")).drop(
        "_words", "_hashes", "_windows", "_sorted")


def _statistics(measured: DataFrame) -> DataFrame:
    """Rates that a few words of a short text cannot throw about, roots where most are zero."""
    words = F.col("n_words") + 20
    return measured.withColumns({
        "word_length": (F.col("word_chars") + 100) / words,
        "symbol_rate": F.sqrt(F.col("n_symbols") / words),
        "line_rate": F.sqrt(F.col("n_dup_lines") / words),
        "repeat_rate": F.sqrt(F.col("n_repeat_words") / words),
        "_lang": F.coalesce(F.col("lang").cast("string"), F.lit("")),
        "_source": F.coalesce(F.col("source").cast("string"), F.lit("")),
    })


def _with_inverse(groups: DataFrame) -> DataFrame:
    """Adds ``w_i_j``, the inverse of the Cholesky factor of each group's covariance ``c_i_j``."""
    size = len(STATISTICS)
    for i in range(size):
        for j in range(i + 1):
            rest = F.col(f"c_{i}_{j}")
            for k in range(j):
                rest = rest - F.col(f"l_{i}_{k}") * F.col(f"l_{j}_{k}")
            groups = groups.withColumn(f"l_{i}_{j}", F.sqrt(rest) if i == j else rest / F.col(f"l_{j}_{j}"))
    for i in range(size):
        for j in range(i + 1):
            total = F.lit(1.0 if i == j else 0.0)
            for k in range(j, i):
                total = total - F.col(f"l_{i}_{k}") * F.col(f"w_{k}_{j}")
            groups = groups.withColumn(f"w_{i}_{j}", total / F.col(f"l_{i}_{i}"))
    return groups.drop(*[f"{kind}_{i}_{j}" for kind in "cl" for i in range(size) for j in range(i + 1)])


def _distance() -> Column:
    """Squared Mahalanobis distance of a row from its group's mean ``m_i``."""
    total = F.lit(0.0)
    for i in range(len(STATISTICS)):
        part = F.lit(0.0)
        for j in range(i + 1):
            part = part + F.col(f"w_{i}_{j}") * (F.col(STATISTICS[j]) - F.col(f"m_{j}"))
        total = total + part * part
    return total


def _estimate(rows: DataFrame) -> DataFrame:
    """Mean and covariance of each group's rows."""
    sums = {f"m_{i}": F.avg(x) for i, x in enumerate(STATISTICS)}
    for i, x in enumerate(STATISTICS):
        for j, y in enumerate(STATISTICS[:i + 1]):
            floor = SPREAD[x] ** 2 if i == j else 0.0
            sums[f"c_{i}_{j}"] = F.covar_pop(x, y) + F.lit(floor)
    return rows.groupBy("_group").agg(*[value.alias(name) for name, value in sums.items()])


def _blended(name: str) -> Column:
    """A parameter of the own group, the language and all texts, weighed by their sizes."""
    value = F.col("_all")[name]
    for level in ("_language", "_own"):
        share = F.col(level)["n"] / (F.col(level)["n"] + EVEN_WEIGHT)
        value = share * F.col(level)[name] + (1 - share) * value
    return value


def robust_estimates(measured: DataFrame) -> DataFrame:
    """For each language and source: centre, inverse covariance root and scale of usual texts.

    ``measured`` holds the counts of :func:`measure` with ``lang`` and
    ``source`` (null counts as empty).  Texts are followed in three groups at
    once: their language and source, their language, and all; small groups lean
    on the wider ones.  An empty table gives an empty one.
    """
    ensure_lineage_checkpoints(measured.sparkSession)
    levels = {"_own": F.xxhash64(F.lit(2), "_lang", "_source"), "_language": F.xxhash64(F.lit(1), "_lang"),
              "_all": F.xxhash64(F.lit(0))}
    rows = _statistics(measured).select("_lang", "_source", F.explode(F.array(*levels.values())).alias("_group"),
                                        *STATISTICS).checkpoint()
    sizes = rows.groupBy("_group").agg(F.count("*").alias("n")).checkpoint()
    few = sizes.count() <= GROUPS_BROADCAST_ROWS

    def with_groups(left: DataFrame, right: DataFrame) -> DataFrame:
        # Shipped to the rows, estimates leave even a very large group where its rows are.
        return left.join(F.broadcast(right) if few else right, "_group")

    # The first centre and spread come from medians, which a minority cannot move.
    middle = rows.groupBy("_group").agg(*[F.percentile_approx(x, 0.5, 1000).alias(f"m_{i}")
                                          for i, x in enumerate(STATISTICS)])
    spread = with_groups(rows, middle).groupBy("_group").agg(
        *[F.first(f"m_{i}").alias(f"m_{i}") for i in range(len(STATISTICS))],
        *[F.percentile_approx(F.abs(F.col(x) - F.col(f"m_{i}")), 0.5, 1000).alias(f"s_{i}")
          for i, x in enumerate(STATISTICS)])
    groups = spread.select("_group", *[f"m_{i}" for i in range(len(STATISTICS))], *[
        (F.pow(1.4826 * F.col(f"s_{i}"), 2) + SPREAD[x] ** 2 if i == j else F.lit(0.0)).alias(f"c_{i}_{j}")
        for i, x in enumerate(STATISTICS) for j in range(i + 1)]).checkpoint()
    for _ in range(STEPS):
        near = with_groups(rows, _with_inverse(groups)).select("_group", *STATISTICS, _distance().alias("d"))
        edge = near.groupBy("_group").agg(F.percentile_approx("d", CENTRAL_SHARE, 1000).alias("edge"))
        groups = _estimate(with_groups(near, edge).where("d <= edge")).checkpoint()
    scale = with_groups(rows, _with_inverse(groups)).groupBy("_group").agg(
        F.greatest(F.lit(1.0), F.percentile_approx(_distance(), 0.5, 1000) / CHI_MEDIAN).alias("scale"))
    estimates = groups.join(scale, "_group").join(sizes, "_group").checkpoint()

    out = rows.select("_lang", "_source").distinct()
    for level, group in levels.items():
        found = estimates.select("_group", F.struct(*estimates.columns).alias(level))
        out = with_groups(out.withColumn("_group", group), found).drop("_group")
    names = [name for name in estimates.columns if name not in ("_group", "n")]
    return _with_inverse(out.select("_lang", "_source", *[_blended(name).alias(name) for name in names])).checkpoint()


def judge(measured: DataFrame, estimates: DataFrame) -> DataFrame:
    """``measured`` with ``base_failed``, ``distance`` and ``kept``.

    A text fails the fixed limits with under ``MIN_WORDS`` words or with over
    ``MAX_REPEAT_PERCENT`` of its words in repeated windows; it is kept if it
    passes them and is no outlier.
    """
    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col("n_words"))
    wanted = [x for x in measured.columns if x not in ("base_failed", "distance", "kept")]
    return (_statistics(measured.select(wanted))
            .join(broadcast_if_small(estimates, GROUPS_BROADCAST_ROWS), ["_lang", "_source"], "left")
            .select(*wanted, failed.alias("base_failed"), (_distance() / F.col("scale")).alias("distance"))
            .withColumn("kept", ~F.col("base_failed") & F.coalesce(F.col("distance") <= FAR, F.lit(True))))


def keep_good_texts(docs: DataFrame) -> DataFrame:
    """The rows of ``docs (text, lang, source, ...)`` that pass, columns unchanged."""
    ensure_lineage_checkpoints(docs.sparkSession)
    counts = measure(docs.select("text", "lang", "source")).drop("text").checkpoint()
    named = docs.select(F.struct(*docs.columns).alias("_row"), "text", "lang", "source")
    # The row number keeps the filter above the counts, which it would otherwise work out anew for each mention.
    numbered = measure(named).withColumn("_number", F.monotonically_increasing_id())
    return judge(numbered, robust_estimates(counts)).where("kept and _number >= 0").select("_row.*")
