"""Mix documents to target weights of domains that are known for some of them only.

A naive Bayes classifier, trained on a table of labels, gives each document a
chance for each domain instead of one hard domain.  Projected gradient descent
then finds a rate of repetition for each document, none below zero, so that the
expected tokens of the domains meet their targets.  Rates start at one, and each
step is scaled by the tokens that the domains hold and share, so that a small
domain gets to its target as fast as a large one.

Documents with equal features have equal chances and so equal rates: they are
summed up before the first step, and each step is one aggregate over the sums.
"""

from __future__ import annotations

from functools import reduce
from operator import add

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .scratch import saved

FEATURES = ("language", "capitals", "symbols", "word_length")


def _bin(share: Column, edges: list[float]) -> Column:
    return reduce(add, [(share > edge).cast("int") for edge in edges])


def text_form(text_col: str = "text", lang_col: str = "lang") -> Column:
    """Coarse features of form, as one struct."""
    text = F.coalesce(F.col(text_col), F.lit(""))
    length = F.length(text) + 50  # so that the shares of short texts stay near those of others
    capitals = F.length(text) - F.length(F.regexp_replace(text, "[A-Z]+", ""))
    symbols = F.length(text) - F.length(F.regexp_replace(text, "[^\\p{L}\\p{N}\\s.,;:'\"-]+", ""))
    edges = [0.0, 0.005, 0.02, 0.05, 0.1, 0.2, 0.4]
    return F.struct(F.coalesce(F.lower(F.trim(F.col(lang_col))), F.lit("")).alias("language"),
                    _bin(capitals / length, edges).alias("capitals"), _bin(symbols / length, edges).alias("symbols"),
                    _bin(F.length(text) / text_tokens(text_col), [3.0, 4.0, 5.0, 6.0, 7.0, 9.0, 12.0]).alias("word_length"))


def text_tokens(text_col: str = "text") -> Column:
    """Stretches between spaces."""
    text = F.coalesce(F.col(text_col), F.lit(""))
    return 1 + F.length(text).cast("long") - F.length(F.replace(text, F.lit(" "), F.lit("")))


def domain_chances(cells: DataFrame, labelled: DataFrame, domains: list[str]) -> DataFrame:
    """Add ``chances``, one for each domain, to a table of distinct forms; ``labelled`` has domain and form."""
    counts = saved(labelled.where(F.col("domain").isin(domains)).groupBy("domain", "form").count(), "labelled")
    total = {d: 0 for d in domains} | {r.domain: r.n for r in counts.groupBy("domain").agg(F.sum("count").alias("n")).collect()}
    everything = sum(total.values()) + len(domains)
    scored = cells.withColumn("logs", F.array(*[F.log(F.lit((total[d] + 1) / everything)) for d in domains]))
    for feature in FEATURES:
        seen = counts.groupBy(F.col("form")[feature].alias("value")).agg(
            F.array(*[F.sum(F.when(F.col("domain") == d, F.col("count")).otherwise(0)) for d in domains]).alias("seen"))
        scored = scored.join(seen, F.col("form")[feature] == F.col("value"), "left").withColumn("logs", F.array(*[
            F.col("logs")[i] + F.log((F.coalesce(F.col("seen")[i], F.lit(0)) + 0.1) / (total[d] + 1.0)) for i, d in enumerate(domains)
        ])).drop("value", "seen")
    odds = scored.withColumn("odds", F.transform("logs", lambda x: F.exp(x - F.array_max("logs"))))
    return odds.withColumn("chances", F.transform(
        "odds", lambda x: x / F.aggregate("odds", F.lit(0.0), lambda a, b: a + b))).drop("logs", "odds")


def _rate(pulls: list[list[float]]) -> Column:
    """The rate after one projected step for each of the pulls so far."""
    if not pulls:
        return F.lit(1.0)
    past = F.array(*[F.array(*[F.lit(float(p)) for p in pull]) for pull in pulls])

    def move(rate: Column, pull: Column) -> Column:
        return F.greatest(F.lit(0.0), rate - F.aggregate(F.zip_with("chances", pull, lambda c, p: c * p), F.lit(0.0), lambda a, b: a + b))

    return F.aggregate(past, F.lit(1.0), move)


def _step_scale(shared: np.ndarray) -> np.ndarray:
    """Inverse of the tokens that each two domains share; domains that can't be told apart move together."""
    tokens = shared.sum(axis=1)
    size = np.sqrt(np.where(tokens > 0, tokens, 1))
    return np.linalg.pinv(shared / np.outer(size, size), rcond=1e-9, hermitian=True) / np.outer(size, size)


def fit_rates(cells: DataFrame, targets: list[float], steps: int = 200, close: float = 1e-3) -> list[list[float]]:
    """How far each step lowers the rate of a document that is surely of a domain, for each domain; they define the rates.

    ``cells`` has (tokens, chances), ``targets`` are shares of all tokens.  The
    fit ends when the expected tokens of every domain are within ``close`` of
    their target, relative to it.  Targets that no rates can meet are approached
    until the totals stand still.
    """
    wanted, tokens, chance = np.array(targets, float), F.col("tokens"), [F.col("chances")[k] for k in range(len(targets))]
    every, *shared = [float(s or 0) for s in cells.agg(F.sum(tokens), *[F.sum(tokens * a * b) for a in chance for b in chance]).first()]
    every = every or 1.0
    scale = _step_scale(np.reshape(shared, (len(targets), -1)) / every)
    pulls: list[list[float]] = []
    last = np.full(len(targets), np.inf)
    for _ in range(steps):
        sums = cells.select("tokens", "chances", _rate(pulls).alias("rate")).agg(*[F.sum(tokens * F.col("rate") * c) for c in chance]).first()
        gap = np.array([float(s or 0) for s in sums]) / every - wanted
        if (abs(gap) <= close * wanted).all() or (abs(gap - last) <= 1e-6 * np.maximum(abs(gap), close * wanted)).all():
            break
        pulls.append((scale @ gap).tolist())
        last = gap
    return pulls


def form_rates(docs: DataFrame, labels: DataFrame, weights: dict[str, float], anchor: str, anchor_rate: float = 1.1,
               id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang") -> DataFrame:
    """(form, chances, rate) for every form of text in ``docs``.

    ``labels`` has (id, domain) for some rows; ``weights`` are the wanted shares
    of tokens.  All in all as many tokens are wanted as give the ``anchor``
    domain the rate ``anchor_rate``; above one, no document that is surely of it is lost.
    Without labels every document has the same chances.
    """
    domains, whole = list(weights), sum(weights.values())
    forms = saved(docs.select(F.col(id_col).alias("id"), text_form(text_col, lang_col).alias("form"),
                              text_tokens(text_col).alias("tokens")), "forms")
    known = labels.select(F.col("id").alias("known"), "domain").distinct()
    labelled = forms.join(known, F.col("id") == F.col("known"))
    cells = saved(domain_chances(forms.groupBy("form").agg(F.sum("tokens").alias("tokens")), labelled, domains), "cells")
    tokens, anchored = cells.agg(F.sum("tokens"), F.sum(F.col("tokens") * F.col("chances")[domains.index(anchor)])).first()
    scale = anchor_rate * float(anchored or 0) / float(tokens or 1) / (weights[anchor] / whole)
    pulls = fit_rates(cells, [scale * weight / whole for weight in weights.values()])
    return saved(cells.select("form", "chances", _rate(pulls).alias("rate")), "rates")


def _taken(docs: DataFrame, rates: DataFrame, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang") -> DataFrame:
    """(doc, mix): every row of ``docs`` and what the mixture does with it."""
    draw = F.pmod(F.xxhash64(F.lit("copies"), "id"), F.lit(1 << 30)) / float(1 << 30)
    copies = F.floor("rate") + (draw < F.col("rate") - F.floor("rate")).cast("int")
    rows = docs.select(F.struct("*").alias("doc"), F.col(id_col).alias("id"), text_tokens(text_col).alias("tokens"),
                       text_form(text_col, lang_col).alias("form"))
    return rows.join(rates, "form").select("doc", F.struct("tokens", "chances", "rate", copies.cast("int").alias("copies")).alias("mix"))


def with_copies(docs: DataFrame, rates: DataFrame, mix_col: str = "mix", **columns) -> DataFrame:
    """Every row of ``docs`` with its tokens, chances and rate, and how many copies the mixture takes.

    The rate is rounded up or down by a hash of the id, so that it is met on
    average and the same way on every run.  Null texts and languages count as empty.
    """
    return _taken(docs, rates, **columns).select("doc.*", F.col("mix").alias(mix_col))


def mixed(docs: DataFrame, rates: DataFrame, **columns) -> DataFrame:
    """The mixture: rows of ``docs``, left out or repeated as their copies say."""
    taken = _taken(docs, rates, **columns).where("mix.copies > 0")
    return taken.select("doc", F.explode(F.expr("sequence(1, mix.copies)"))).select("doc.*")
