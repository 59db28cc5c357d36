"""Quality rules whose cutoffs carry a guarantee on how many good documents they lose.

Every document gets a few rule scores (share of symbols, of repeated lines, ...).
For each stratum (language) and rule, labelled good documents say how far the
cutoff must stay: it may reject at most ``k`` of the ``n`` good ones, ``k`` being
the largest count for which an exact binomial test still excludes, at the
corrected level, a true loss above the rule's share of ``max_loss``.  Any higher
cutoff keeps the guarantee, so the one that best parts bad from good is taken.
Strata with too few labels for a proof are pooled into one with its own bound; if
all labels together are too few, there is no cutoff and nothing is lost.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marginlens.llm.native import bind, words

MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50
SYMBOLS = "#*$%&|<>"

#: Rule scores, each from 0 to 1, higher being worse.
RULES = ("symbol_share", "dup_line_share", "repeat_share", "capital_share")
#: Scores are counted on a grid of this many steps, so counts per stratum stay small.
STEPS = 1000
#: Strata with their own cutoffs at most, by number of labels; all others share one.
MAX_STRATA = 200
OTHERS = "(others)"


def _repeat_words(ws: Column) -> Column:
    """How many words lie in a three-word window that occurs twice or more."""

    def covered(grams: Column) -> Column:
        placed = F.sort_array(F.transform(grams, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))

        def count(p: Column) -> Column:
            twin = lambda x, i: (F.get(p, i - 1)["h"] == x["h"]) | (F.get(p, i + 1)["h"] == x["h"])
            repeated = F.filter(p, lambda x, i: F.coalesce(twin(x, i), F.lit(False)))
            at = F.flatten(F.transform(repeated, lambda x: F.array(x["i"], x["i"] + 1, x["i"] + 2)))
            return F.size(F.array_distinct(at))

        return F.when(F.size(F.array_distinct(grams)) == F.size(grams), 0).otherwise(bind(placed, count))

    last = F.size(ws) - 3
    grams = F.transform(F.sequence(F.lit(0), last), lambda i: F.xxhash64(F.get(ws, i), F.get(ws, i + 1), F.get(ws, i + 2)))
    return F.when(last < 0, 0).otherwise(bind(grams, covered))


def measures(text: Column) -> Column:
    """Struct of the base counts and rule scores of one text; null counts as empty."""
    text = F.coalesce(text, F.lit(""))
    spoken = F.filter(F.split(text, "\n", -1), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    lines = bind(spoken, lambda x: F.struct(F.size(x).alias("n"), (F.size(x) - F.size(F.array_distinct(x))).alias("dup")))
    by_word = bind(
        words(text),
        lambda ws: F.struct(
            F.size(ws).alias("n"), F.length(F.array_join(ws, "")).alias("chars"), _repeat_words(ws).alias("repeat")
        ),
    )
    symbols = F.length(text) - F.length(F.translate(text, SYMBOLS, ""))
    capitals = F.regexp_count(text, F.lit("[A-Z]"))

    def row(x: Column) -> Column:
        share = lambda part, whole: F.when(whole > 0, F.least(part / whole, F.lit(1.0))).otherwise(0.0)
        n, chars = x["w"]["n"], x["w"]["chars"]
        return F.struct(
            n.cast("long").alias("n_words"),
            chars.cast("long").alias("word_chars"),
            x["s"].cast("long").alias("n_symbols"),
            x["l"]["dup"].cast("long").alias("n_dup_lines"),
            x["w"]["repeat"].cast("long").alias("n_repeat_words"),
            ((n < MIN_WORDS) | (100 * x["w"]["repeat"].cast("long") > MAX_REPEAT_PERCENT * n)).alias("base_failed"),
            share(x["s"], chars).alias("symbol_share"),
            share(x["l"]["dup"], x["l"]["n"]).alias("dup_line_share"),
            share(x["w"]["repeat"], n).alias("repeat_share"),
            share(x["c"], chars).alias("capital_share"),
        )

    parts = F.struct(by_word.alias("w"), lines.alias("l"), symbols.alias("s"), capitals.alias("c"))
    return bind(parts, row)


def allowed_rejections(n: Column, loss: float, level: float) -> Column:
    """Largest ``k`` with P(Binomial(n, loss) <= k) <= level, or -1 if there is none.

    The terms are summed in log space from k = 0 on, up to the mean.
    """
    odds = F.log(F.lit(loss / (1 - loss)))
    start = F.struct((n * F.log(F.lit(1 - loss))).alias("term"), F.lit(float("-inf")).alias("total"), F.lit(-1).cast("long").alias("k"))

    def step(s: Column, j: Column) -> Column:
        high, low = F.greatest(s["total"], s["term"]), F.least(s["total"], s["term"])
        total = high + F.log1p(F.exp(low - high))
        term = s["term"] + F.log((n - j) / (j + 1.0)) + odds
        return F.struct(term.alias("term"), total.alias("total"), F.when(total <= F.log(F.lit(level)), j).otherwise(s["k"]).alias("k"))

    upto = F.sequence(F.lit(0).cast("long"), F.floor(n * loss).cast("long"))
    return F.aggregate(upto, start, step, lambda s: s["k"])


def strata(labelled: DataFrame, by: str, good: str, loss: float, error: float) -> tuple[list[str], int]:
    """The strata with cutoffs of their own, and their number with the pooled rest.

    As many as possible, those with most good labels, such that each of them and the
    rest has enough for a proof of ``loss`` at an even part of ``error``.  Only
    numbers of labels decide, no scores, so the proofs hold.
    """
    counts = labelled.where(F.col(good).isNotNull()).groupBy(F.col(by).cast("string").alias("stratum")).agg(F.count_if(good).alias("good"), F.count("*").alias("n"))
    all_good, n = counts.agg(F.coalesce(F.sum("good"), F.lit(0)), F.coalesce(F.sum("n"), F.lit(0))).first()
    top = counts.where("stratum is not null").orderBy(F.desc("good"), "stratum").limit(MAX_STRATA).collect()
    for size in range(len(top), 0, -1):
        own = top[:size]
        pooled = n > sum(row["n"] for row in own)
        least = min(own[-1]["good"], all_good - sum(row["good"] for row in own) if pooled else all_good)
        if least * math.log(1 - loss) <= math.log(error / (size + pooled)):
            return [row["stratum"] for row in own], size + pooled
    return [], 1


def fit_cutoffs(
    labelled: DataFrame, stratum: str = "lang", good: str = "good", max_loss: float = 0.01, error: float = 0.05, cost: float = 20.0
) -> dict[str, dict[str, float]]:
    """The cutoff of each stratum and rule; a score above it is rejected.

    ``labelled`` holds the rule scores, the stratum and a boolean ``good``.  With
    probability 1 - ``error``, for all strata at once, at most ``max_loss`` of the
    good documents of each are rejected: both are divided evenly among the rules,
    and the error among the strata too.  Strata with too few good labels count as one,
    OTHERS.  Among the permitted cutoffs, the one with
    the greatest (share of bad rejected) - ``cost`` * (share of good rejected)
    wins, then the highest.  Rows with a null label are ignored.
    """
    known, n_strata = strata(labelled, stratum, good, max_loss / len(RULES), error / len(RULES))
    rows = (
        labelled.where(F.col(good).isNotNull())
        .select(
            F.when(F.col(stratum).isin(known), F.col(stratum)).otherwise(OTHERS).alias("stratum"),
            F.col(good).alias("good"),
            F.explode(F.array(*(F.struct(F.lit(r).alias("rule"), F.ceil(F.col(r) * STEPS).alias("bin")) for r in RULES))).alias("x"),
        )
    )
    grid = rows.groupBy("stratum", "x.rule", "x.bin").agg(
        F.count_if("good").alias("good"), F.count_if(~F.col("good")).alias("bad")
    )
    cell = Window.partitionBy("stratum", "rule")
    above = cell.orderBy(F.desc("bin")).rowsBetween(Window.unboundedPreceding, -1)
    totals = grid.select(
        "stratum",
        "rule",
        "bin",
        F.coalesce(F.sum("good").over(above), F.lit(0)).alias("good_above"),
        F.coalesce(F.sum("bad").over(above), F.lit(0)).alias("bad_above"),
        F.sum("good").over(cell).alias("n_good"),
        F.sum("bad").over(cell).alias("n_bad"),
    )
    level = error / (len(RULES) * n_strata)
    limits = totals.groupBy("stratum", "rule").agg(F.first("n_good").alias("n")).select(
        "stratum", "rule", allowed_rejections(F.col("n"), max_loss / len(RULES), level).alias("allowed")
    )
    gain = F.col("bad_above") / F.greatest("n_bad", F.lit(1)) - cost * F.col("good_above") / F.greatest("n_good", F.lit(1))
    best = (
        totals.join(limits, ["stratum", "rule"])
        .where(F.col("good_above") <= F.col("allowed"))
        .groupBy("stratum", "rule")
        .agg((F.max_by("bin", F.struct(gain, F.col("bin"))) / STEPS).alias("cutoff"))
    )
    cutoffs: dict[str, dict[str, float]] = {}
    for row in best.collect():  # at most (MAX_STRATA + 1) * len(RULES) rows
        cutoffs.setdefault(row["stratum"], {})[row["rule"]] = row["cutoff"]
    return cutoffs


def verdict(measured: Column, stratum: Column, cutoffs: dict[str, dict[str, float]]) -> Column:
    """Whether a document stays: its base rule held and no score is above its stratum's cutoff.

    ``measured`` is the struct of ``measures``.  Strata without cutoffs of their own,
    null among them, take those of the pooled rest; where there are none either,
    only the base rule decides.
    """
    known = [name for name in cutoffs if name != OTHERS]
    own = F.when(stratum.isin(known), stratum).otherwise(OTHERS) if known else F.lit(OTHERS)
    kept = ~measured["base_failed"]
    for rule in RULES:
        pairs = [F.lit(x) for name, by_rule in cutoffs.items() if rule in by_rule for x in (name, by_rule[rule])]
        if pairs:
            kept = kept & F.coalesce(measured[rule] <= F.try_element_at(F.create_map(*pairs), own), F.lit(True))
    return kept
