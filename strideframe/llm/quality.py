"""Quality rules whose cutoffs are chosen on labelled documents under a bound on false rejections.

A document fails at once when it is short or mostly repetition. Further rules
compare a share (symbols, exclamation marks, repeated lines, ...) with a cutoff. For each
stratum the labelled documents decide which cutoffs may be used: one is certified
only if an exact binomial test shows that it rejects at most the allowed share
of good documents, at a level divided by the number of all tests made. Of the
certified cutoffs the one that separates poor from good documents best is taken.
Everything here is DataFrame expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

SPACES = r"[\x20\x09-\x0D]+"

#: Candidate cutoffs of each rule: a document is rejected when its value lies above.
CUTOFFS = {
    "symbols_per_word": (0.02, 0.05, 0.1, 0.2, 0.4, 0.8),
    "exclamations_per_word": (0.02, 0.05, 0.1, 0.2, 0.4, 0.8),
    "repeated_word_share": (0.1, 0.15, 0.2, 0.3, 0.4),
    "repeated_line_share": (0.1, 0.2, 0.3, 0.5, 0.7),
}


def _with_repeated_words(df: DataFrame) -> DataFrame:
    """Add ``n_repeat_words``, the words in three-word runs that occur twice or more.

    ``triples`` holds a hash for each run, in order. Runs are sorted only in texts
    that repeat one. Each step is a column of its own, so that it is computed once.
    """
    runs = F.when(F.size(F.array_distinct("triples")) < F.size("triples"), F.col("triples"))
    placed = F.sort_array(F.arrays_zip(F.col("runs").alias("run"), F.sequence(F.lit(1), F.size("runs")).alias("at")))
    twins = F.filter(
        F.arrays_zip(F.col("placed").alias("a"), F.slice("placed", F.lit(2), F.size("placed")).alias("b")),
        lambda p: p["a"]["run"] == p["b"]["run"],
    )
    at = F.sort_array(F.array_union(F.col("twins.a.at"), F.col("twins.b.at")))
    steps = F.arrays_zip(F.col("at").alias("a"), F.slice("at", F.lit(2), F.size("at")).alias("b"))
    covered = F.aggregate(
        steps, F.lit(0).cast("long"), lambda n, p: n + F.coalesce(F.least(p["b"] - p["a"], F.lit(3)), F.lit(3))
    )
    return (
        df.withColumn("runs", runs)
        .withColumn("placed", F.when(F.col("runs").isNotNull(), placed))
        .withColumn("twins", twins)
        .withColumn("at", at)
        .withColumn("n_repeat_words", F.coalesce(covered, F.lit(0).cast("long")))
    )


def quality_scores(docs: DataFrame) -> DataFrame:
    """The counts behind the rules for every row, next to the row itself in ``doc``.

    Adds ``n_words``, ``word_chars``, ``n_symbols``, ``n_dup_lines``,
    ``n_repeat_words``, ``base_failed`` and a column for each rule of ``CUTOFFS``.
    A null text has no words. Input columns may have any names, as they stay nested.
    """
    text = F.coalesce("doc.text", F.lit(""))
    words = F.array_remove(F.split(text, SPACES), "")
    lines = F.filter(F.split(text, "\n"), lambda x: x.rlike(r"[^\x20\x09-\x0D]"))
    n = F.size("words")
    # The last two runs are shorter; each is unlike all others.
    triples = F.transform("words", lambda w, i: F.xxhash64(w, F.get("words", i + 1), F.get("words", i + 2)))
    share = lambda value, total: F.when(total > 0, value / total).otherwise(F.lit(0.0))
    return (
        docs.select(F.struct(*docs.columns).alias("doc"))
        .select("doc", words.alias("words"), lines.alias("lines"))
        .select(
            "doc",
            n.cast("long").alias("n_words"),
            F.length(F.array_join("words", "")).cast("long").alias("word_chars"),
            F.regexp_count(text, F.lit(r"[#*$%&|<>]")).cast("long").alias("n_symbols"),
            (F.length(text) - F.length(F.replace(text, F.lit("!"), F.lit("")))).alias("n_exclamations"),
            F.size("lines").alias("n_lines"),
            (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
            triples.alias("triples"),
        )
        .transform(_with_repeated_words)
        .select(
            "doc",
            *("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"),
            ((F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))).alias("base_failed"),
            share(F.col("n_symbols"), F.col("n_words")).alias("symbols_per_word"),
            share(F.col("n_exclamations"), F.col("n_words")).alias("exclamations_per_word"),
            share(F.col("n_repeat_words"), F.col("n_words")).alias("repeated_word_share"),
            share(F.col("n_dup_lines"), F.col("n_lines")).alias("repeated_line_share"),
        )
    )


def binomial_tail(k: Column, n: Column, p: float) -> Column:
    """The exact chance of at most ``k`` successes in ``n`` draws of chance ``p``; 1 where ``k`` is ``n * p`` or more.

    The upper Clopper-Pearson bound on the success rate is at most ``p`` exactly
    where this chance is at most the level of the test.
    """
    start = F.struct((n * F.log1p(F.lit(-p))).alias("term"), F.exp(n * F.log1p(F.lit(-p))).alias("total"))
    odds = F.log(F.lit(p / (1 - p)))

    def step(acc: Column, i: Column) -> Column:
        term = acc["term"] + F.log((n - i + 1) / i) + odds
        return F.struct(term.alias("term"), (acc["total"] + F.exp(term)).alias("total"))

    draws = F.when(k > 0, F.sequence(F.lit(1).cast("long"), k)).otherwise(F.array().cast("array<long>"))
    return F.when(k >= n * p, F.lit(1.0)).otherwise(F.aggregate(draws, start, step, lambda acc: acc["total"]))


def certified_cutoffs(scores: DataFrame, labels: DataFrame, stratum: str, risk: float = 0.05, level: float = 0.05) -> DataFrame:
    """For each stratum and rule the chosen cutoff, where the labelled documents certify one.

    With chance ``1 - level`` the rules together reject at most ``risk`` of the good
    documents in every stratum: each rule may use an equal part of ``risk``, and
    ``level`` is divided by the number of strata and rules. A rule's cutoffs are
    tested from mild to strict up to the first that fails, so their number costs
    nothing. Labels count once for each document; one with both labels counts as
    good. Strata with too few labelled documents get no cutoff: with four strata and
    the default risk and level, one that rejects no good document needs 459 of them.
    """
    truth = labels.where("doc_id is not null and quality is not null").groupBy("doc_id").agg(F.max("quality").alias("quality"))
    rules = F.array(
        *(
            F.struct(F.lit(rule).alias("rule"), F.array(*map(F.lit, cuts)).alias("cuts"), F.col(rule).alias("value"))
            for rule, cuts in CUTOFFS.items()
        )
    )
    # A row's level is the number of cutoffs that it exceeds.
    levels = (
        scores.where(~F.col("base_failed"))
        .select(F.col("doc.doc_id").alias("doc_id"), F.col(f"doc.{stratum}").alias("stratum"), F.explode(rules).alias("r"))
        .join(truth, "doc_id")
        .select("stratum", "r.rule", "r.cuts", F.size(F.filter("r.cuts", lambda c: F.col("r.value") > c)).alias("above"), "quality")
        .groupBy("stratum", "rule", "cuts", "above")
        .agg(F.count_if(F.col("quality") > 0).alias("good"), F.count_if(F.col("quality") <= 0).alias("poor"))
    )
    rule = Window.partitionBy("stratum", "rule")
    higher = rule.orderBy(F.desc("above"))
    rejected = levels.select(
        "*",
        F.sum("good").over(rule).alias("all_good"),
        F.sum("poor").over(rule).alias("all_poor"),
        F.sum("good").over(higher).alias("good_lost"),
        F.sum("poor").over(higher).alias("poor_lost"),
    ).where("above > 0 and poor_lost > 0")
    n_strata = max(1, levels.select("stratum").distinct().count())
    # A stricter cutoff loses no fewer good documents, so all that pass stand before the first that fails.
    tests = n_strata * len(CUTOFFS)
    gain = F.col("poor_lost") / F.col("all_poor") - F.col("good_lost") / F.greatest("all_good", F.lit(1))
    return (
        rejected.where(binomial_tail(F.col("good_lost"), F.col("all_good"), risk / len(CUTOFFS)) <= level / tests)
        .where(gain > 0)
        .groupBy("stratum", "rule")
        .agg(F.max_by(F.element_at("cuts", F.col("above")), F.struct(gain, "above")).alias("cutoff"))
    )


def judge_quality(scores: DataFrame, labels: DataFrame, stratum: str = "lang", risk: float = 0.05, level: float = 0.05) -> DataFrame:
    """Add ``kept`` to scored rows: false where the base rules or a certified cutoff reject the row.

    ``scores`` is read twice, so pass a written table. A null stratum is a stratum
    of its own. Repeated rows are judged alike; empty tables give empty results.
    """
    cutoffs = (
        certified_cutoffs(scores, labels, stratum, risk, level)
        .groupBy(F.col("stratum").alias("cut_stratum"))
        .pivot("rule", list(CUTOFFS))
        .agg(F.first("cutoff"))
        .select("cut_stratum", *(F.col(r).alias(f"cut_{r}") for r in CUTOFFS))
    )
    over = F.lit(False)
    for r in CUTOFFS:
        over = over | F.coalesce(F.col(r) > F.col(f"cut_{r}"), F.lit(False))
    joined = scores.join(cutoffs, F.col(f"doc.{stratum}").eqNullSafe(F.col("cut_stratum")), "left")
    return joined.select(*scores.columns, (~(F.col("base_failed") | over)).alias("kept"))
