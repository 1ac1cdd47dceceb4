"""Document quality and toxicity from labelled examples and from where a document comes from.

A naive Bayes model gives the evidence of each text.  The share of bad
documents of its site, and of the section within the site, gives the prior.
Sites and sections with few documents lean on the level above.
"""

from __future__ import annotations

import math
from collections import Counter
from functools import cache
from operator import itemgetter

import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from harvestry.llm.common import map_texts
from harvestry.llm.quality_rules import RULES, TextFacts, measure
from harvestry.session import staged

TARGETS = ("low_quality", "toxic")
WORD = regex.compile(r"[\p{L}\p{N}]+")
STEM_LETTERS = 5
STEM = itemgetter(slice(STEM_LETTERS))
RARE = 0.01  # the share of bad documents where no labels tell it
ALL = "*"  # stands for the documents of all sections


def mostly_repeated(facts: TextFacts) -> bool:
    return 2 * facts.n_repeat_words > len(facts.words)


def features(text: str | None) -> set[str]:
    """The distinct lower-case words of a whole text, its frequent stems, and a mark for each quality rule it breaks.

    A stem is the beginning of a word, written with a star.  It is frequent with
    two words or more, and one in a hundred.  Rare forms of a word share it.
    """
    facts = measure(text)
    marks = {f"<{rule.__name__}>" for rule in (mostly_repeated, *RULES) if rule(facts)}
    words = WORD.findall((text or "").lower())
    least = max(2, len(words) / 100)
    return marks.union(words, (f"{stem}*" for stem, n in Counter(map(STEM, words)).items() if n >= least))


def _part(n: Column, expected: Column) -> Column:
    return F.when(n > 0, n * F.log(n / expected)).otherwise(0.0)


def learn_weights(docs: DataFrame, labels: DataFrame, max_rows: int = 20_000,
                  section: str = "lang") -> tuple[dict[tuple[str, str], list[float]], dict[str, float]]:
    """Log-likelihood ratios of telling features, and the share of bad documents, for each target.

    Learns from about ``max_rows`` labelled documents, chosen by the hashed
    ``doc_id``; of equal texts it takes one.  It keeps the signs of trouble:
    features ten times as frequent in bad documents, beyond chance by a
    likelihood-ratio test, which also holds for small counts.  Each section is
    tested on its own and all together, so a small language has signs of its
    own; the keys are section and feature.  What good documents have more of is
    mostly length, and does not count.

    Without labelled documents nothing speaks against any document: there are no
    signs, and trouble is taken to be rare.
    """
    known = labels.where("quality IS NOT NULL AND toxic IS NOT NULL").groupBy("doc_id").agg(
        (1 - F.min("quality")).alias("low_quality"), F.max("toxic").alias("toxic"))
    share = min(1.0, max_rows / max(1, known.count()))
    known = known.where(F.pmod(F.xxhash64("doc_id"), F.lit(1 << 20)) < int(share * (1 << 20)))
    named = docs.select("doc_id", "text", F.coalesce(F.col(section).cast("string"), F.lit("")).alias("section"))
    texts = named.join(known, "doc_id").dropDuplicates(["text"])
    rows = map_texts(texts, lambda: lambda text: (list(features(text)),), "features array<string>",
                     keep=("section", *TARGETS))
    rows = staged(rows, "labelled-features")
    n, *bad = rows.agg(F.count("*"), *[F.coalesce(F.sum(t), F.lit(0)) for t in TARGETS]).first()
    level = F.explode(F.array("section", F.lit(ALL))).alias("section")
    sizes = rows.select(level, *TARGETS).groupBy("section").agg(
        F.count("*").alias("all_n"), *[F.sum(t).alias(f"all_{t}") for t in TARGETS])
    of_section = rows.select("section", F.explode("features").alias("feature"), *TARGETS).groupBy(
        "section", "feature").agg(F.count("*").alias("n"), *[F.sum(t).alias(t) for t in TARGETS])
    seen = of_section.select(level, "feature", "n", *TARGETS).groupBy("section", "feature").agg(
        *[F.sum(c).alias(c) for c in ("n", *TARGETS)]).join(F.broadcast(sizes), "section")  # a row for each section

    def ratio(target: str) -> Column:
        with_it, total, with_bad, n_bad = F.col("n"), F.col("all_n"), F.col(target), F.col(f"all_{target}")
        with_good, n_good = with_it - with_bad, total - n_bad
        value = F.log((with_bad + 0.5) / (n_bad + 1.0) / ((with_good + 0.5) / (n_good + 1.0)))
        without = total - with_it
        surprise = 2 * (_part(with_bad, with_it * n_bad / total) + _part(with_good, with_it * n_good / total)
                        + _part(n_bad - with_bad, without * n_bad / total)
                        + _part(n_good - with_good, without * n_good / total))
        return F.when((value > math.log(10)) & (surprise > 20), value).otherwise(0.0).alias(target)

    weights = seen.select("section", "feature", *[ratio(t) for t in TARGETS])
    # Their number is bounded by the labelled rows that were learned from.
    signs = weights.where(F.greatest(*TARGETS) > 0).collect()
    rates = {t: (b + 0.5) / (n + 1.0) if n else RARE for t, b in zip(TARGETS, bad)}
    return {(r.section, r.feature): [r[t] for t in TARGETS] for r in signs}, rates


def section_weights(weights: dict[tuple[str, str], list[float]], section: str) -> dict[str, list[float]]:
    """The weights for texts of one section: its own, and for other features those of all sections.

    A word counts only where its stem does not, or one sign would count twice.
    """
    found = {f: w for level in (ALL, section) for (of, f), w in weights.items() if of == level}
    none = [0.0] * len(TARGETS)
    return {f: w if f.endswith(("*", ">")) else [0.0 if of_stem else own for own, of_stem in zip(
        w, found.get(f"{STEM(f)}*", none))] for f, w in found.items()}


def _logit(p: Column) -> Column:
    return F.log(p / (1 - p))


def _sigmoid(x: Column) -> Column:
    return 1 / (1 + F.exp(-x))


def _strength(groups: DataFrame, target: str) -> float:
    """How many documents the prior of a group counts as, from the spread of the group rates.

    The spread beyond what chance explains is the variance of the prior
    (method of moments); similar groups give a strong prior.
    """
    rate = F.col(target) / F.col("n")
    mean, spread, noise = groups.agg(
        F.sum(target) / F.sum("n"), F.var_pop(rate), F.avg(1 / F.col("n"))).first()
    if not mean or mean >= 1 or spread is None:
        return 1.0
    chance = mean * (1 - mean)
    return min(1e4, max(1.0, chance / max(spread - chance * noise, 1e-9) - 1))


def classify(docs: DataFrame, weights: dict[tuple[str, str], list[float]], rates: dict[str, float],
             site: str = "source", section: str = "lang") -> DataFrame:
    """Judge each document: ``doc_id, p_low_quality, p_toxic, kept``.

    The evidence of all documents is summed by site and by section, and each
    level is shrunk towards the one above.  The posterior joins the document's
    own evidence with the prior of its section; ``kept`` means that both
    probabilities are below one half.  Null sites and sections are groups of
    their own, and a null text counts as empty.
    """
    def make():
        weights_of = cache(lambda name: section_weights(weights, name))

        def of_text(row):
            known = weights_of(row["section"])
            found = [known[f] for f in features(row["text"]) if f in known]
            return tuple(float(sum(w[i] for w in found)) for i in range(len(TARGETS)))

        return of_text

    named = docs.select("doc_id", "text", F.coalesce(F.col(site).cast("string"), F.lit("")).alias("site"),
                        F.coalesce(F.col(section).cast("string"), F.lit("")).alias("section"))
    named = named.withColumn("found", F.struct("text", "section"))
    evidence = staged(map_texts(named, make, ", ".join(f"{t} double" for t in TARGETS), column="found",
                                keep=("doc_id", "site", "section")), "evidence")
    soft = [_sigmoid(F.col(t) + math.log(r / (1 - r))).alias(t) for t, r in rates.items()]
    sections = staged(evidence.select("site", "section", *soft).groupBy("site", "section").agg(
        F.count("*").alias("n"), *[F.sum(t).alias(t) for t in TARGETS]), "sections")
    sites = sections.groupBy("site").agg(F.sum("n").alias("site_n"), *[F.sum(t).alias(f"site_{t}") for t in TARGETS])
    total = sections.agg(F.sum("n").alias("n"), *[F.sum(t).alias(t) for t in TARGETS]).first()
    as_groups = sites.select(F.col("site_n").alias("n"), *[F.col(f"site_{t}").alias(t) for t in TARGETS])
    priors = []
    for t in TARGETS:
        overall = min(0.999, max(0.001, (total[t] or 0.0) / max(1, total["n"] or 0)))
        k_site, k_section = _strength(as_groups, t), _strength(sections, t)
        of_site = (F.col(f"site_{t}") + k_site * overall) / (F.col("site_n") + k_site)
        of_section = (F.col(t) + k_section * of_site) / (F.col("n") + k_section)
        priors.append(F.greatest(F.lit(1e-6), F.least(F.lit(1 - 1e-6), of_section)).alias(f"prior_{t}"))
    levels = sections.join(sites, "site").select("site", "section", *priors)
    judged = evidence.join(levels, ["site", "section"]).select(
        "doc_id", *[_sigmoid(F.col(t) + _logit(F.col(f"prior_{t}"))).alias(f"p_{t}") for t in TARGETS])
    return judged.withColumn("kept", (F.col("p_low_quality") < 0.5) & (F.col("p_toxic") < 0.5))
