"""Mix documents so that the kinds of text in them reach target weights, with DataFrame operations alone.

Most documents have no label, so a classifier gives each one a probability for every domain: logistic
regression over the presence of telling words and of text traits, learned from a labelled table. A
document then belongs to each domain in part, and has a rate at which it should be used. Expected
tokens of a domain are the sum of rate, tokens and probability. Projected gradient descent on the
squared distance to the target totals finds the rates: each step sums the domains' tokens over all
documents, and only these sums, one number per domain, reach the driver.
"""

from __future__ import annotations

from collections.abc import Mapping
from typing import NamedTuple

import numpy as np
from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import CountVectorizerModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sitefold.llm.storage import cut, sample_rows, stored


def _traits(text: Column, words: Column, tokens: Column) -> Column:
    """Coarse steps of mean word length, share of distinct words and share of symbols."""
    size = F.greatest(tokens, F.lit(1))
    symbols = F.regexp_count(text, F.lit("[#*$%&|<>!]"))
    steps = {"length": F.floor(2 * F.length(text) / size), "distinct": F.least(F.floor(16 * F.size(words) / size), F.lit(4)),
             "symbols": F.least(F.floor(8 * symbols / size), F.lit(4))}
    return F.array(*(F.concat(F.lit(f"\t{name} "), step.cast("string")) for name, step in steps.items()))


def read_evidence(texts: DataFrame) -> DataFrame:
    """Words and traits of ``texts`` (``id``, ``text``), with the number of words and a key."""
    text = F.coalesce(F.col("text"), F.lit(""))
    return (texts.select("id", F.xxhash64("id", "text").alias("key"), text.alias("text"),
                    F.filter(F.split(F.lower(text), r"[\s.,!?;:]+"), lambda w: w != "").alias("parts"))
            .select("id", "key", "text", F.size("parts").cast("long").alias("tokens"),
                    F.array_distinct("parts").alias("words"))
            .select("id", "key", "tokens",
                    F.concat("words", _traits(F.col("text"), F.col("words"), F.col("tokens"))).alias("evidence")))


class Classifier(NamedTuple):
    """Log-linear in the telling words that a document has; without words, domains are equally likely."""

    domains: list[str]
    seen: list[bool]  # whether any labelled document belongs to the domain
    words: CountVectorizerModel | None = None
    model: LogisticRegressionModel | None = None

    def add_posteriors(self, rows: DataFrame) -> DataFrame:
        """``rows`` with ``posteriors`` in place of ``evidence``; each step is computed once per row."""
        if self.words:
            rows = self.model.transform(self.words.transform(rows)).withColumn("margins", vector_to_array("margins"))
        else:
            rows = rows.withColumn("margins", F.array(*(F.lit(0.0) for _ in self.domains)))
        sums = F.array(*(F.get("margins", F.lit(k)) if s else F.lit(None).cast("double") for k, s in enumerate(self.seen)))
        return (rows.withColumn("sums", sums).withColumn("most", F.array_max("sums"))
                # Against overflow, and so that no probability is exactly 0. A domain that no labelled document
                # belongs to has no sum; it is next to impossible.
                .withColumn("powers", F.transform("sums", lambda x: F.exp(F.greatest(x - F.col("most"), F.lit(-30.0)))))
                .withColumn("total", F.aggregate("powers", F.lit(0.0), lambda a, b: a + b))
                .withColumn("posteriors", F.transform("powers", lambda x: x / F.col("total")))
                .drop("evidence", "hits", "margins", "sums", "most", "powers", "total"))


def learn_domains(texts: DataFrame, labels: DataFrame, domains: Mapping[str, str], id_column: str,
                  max_rows: int = 20_000) -> Classifier:
    """A classifier from at most ``max_rows`` labelled documents, taken by a hash of their id.

    ``domains`` maps each name to an SQL condition on ``labels``; the first one that holds counts. All
    words that tell about the domain more than chance would are used: few documents of a rare domain or
    language share its most telling words.
    """
    names = list(domains)
    domain = F.lit(None).cast("int")
    for k in range(len(names) - 1, -1, -1):
        domain = F.when(F.expr(domains[names[k]]), F.lit(k)).otherwise(domain)
    known = stored(labels.select(F.col(id_column).alias("id"), domain.alias("domain")).filter("domain is not null")
                   .groupBy("id").agg(F.min("domain").alias("domain")), "labels")
    known = stored(sample_rows(known, "id", max_rows), "labelled")
    sample = cut(read_evidence(texts.join(known.select("id"), "id", "left_semi")).join(known, "id")
                 .select("domain", "evidence"))
    sizes = {r["domain"]: r["n"] for r in sample.groupBy("domain").agg(F.count(F.lit(1)).alias("n")).collect()}
    rows = [sizes.get(k, 0) for k in range(len(names))]
    total = sum(rows)
    if not total:
        return Classifier(names, [True] * len(names))
    counts = [F.sum((F.col("domain") == k).cast("long")).alias(f"n{k}") for k in range(len(names))]
    words = (sample.select("domain", F.explode("evidence").alias("word")).groupBy("word").agg(*counts))
    all_ = sum((F.col(f"n{k}") for k in range(len(names))), F.lit(0))

    def surprise(seen: Column, expected: Column) -> Column:
        return F.when(seen > 0, seen * F.log(seen / expected)).otherwise(F.lit(0.0))

    # mutual information of the word's presence and the domain, times the number of rows
    tells = sum((surprise(F.col(f"n{k}"), all_ * rows[k] / total)
                 + surprise(rows[k] - F.col(f"n{k}"), (total - all_) * rows[k] / total)
                 for k in range(len(names)) if rows[k]), F.lit(0.0))
    best = words.withColumn("tells", tells).filter("tells > 5").orderBy(F.desc("tells"), "word").select("word").collect()
    seen = [n > 0 for n in rows]
    if not best or sum(seen) < 2:
        return Classifier(names, seen)
    presence = CountVectorizerModel.from_vocabulary([r["word"] for r in best], "evidence", "hits", binary=True)
    features = presence.transform(sample.coalesce(4)).select(F.col("domain").cast("double").alias("label"), "hits")
    model = LogisticRegression(featuresCol="hits", rawPredictionCol="margins", probabilityCol="", predictionCol="",
                               family="multinomial", regParam=1e-3, maxIter=30).fit(features)
    return Classifier(names, seen, presence, model)


def fit_rates(members: DataFrame, shares: list[float], main: int, tolerance: float = 1e-4,
              patience: int = 30) -> list[float]:
    """The pull of each domain; a document's rate is 1 less its probabilities times these, at least 0.

    ``members`` has ``tokens`` and ``posteriors``. Totals are set so that the domain ``main`` keeps all
    of its tokens. It stops when every domain's total is within ``tolerance`` of all tokens. Some targets
    can't be reached, such as those of a domain without texts: when ``patience`` steps in a row bring the
    totals no nearer, the nearest rates are returned.
    """
    count = range(len(shares))
    member = [F.col("posteriors")[k] for k in count]
    mine = [F.sum(F.col("tokens") * m * n) for m in member for n in member]
    overlap = np.array([x or 0.0 for x in members.agg(*mine).first()]).reshape(len(shares), -1)
    have = overlap.sum(axis=1)
    everything = float(have.sum())
    pull = np.zeros(len(shares))
    if not everything or not shares[main]:
        return pull.tolist()
    targets = np.array(shares) / shares[main] * have[main]
    # Steps are measured by how far domains share documents; rates held at 0 only make them shorter.
    step = np.linalg.pinv(overlap, rcond=1e-9)
    nearest, best, waited = np.inf, pull.tolist(), 0
    while waited < patience:
        weight = F.col("tokens") * rate(pull.tolist())
        used = np.array([x or 0.0 for x in members.agg(*(F.sum(weight * m) for m in member)).first()])
        off = np.abs(used - targets).max() / everything
        waited = 0 if off < nearest - tolerance / 10 else waited + 1
        if off < nearest:
            nearest, best = off, pull.tolist()
        if off <= tolerance:
            break
        pull = pull + step @ (used - targets)
    return best


def rate(pull: list[float]) -> Column:
    return F.greatest(F.lit(0.0), F.lit(1.0) - sum((F.col("posteriors")[k] * p for k, p in enumerate(pull)), F.lit(0.0)))


def mix_domains(docs: DataFrame, labels: DataFrame, domains: Mapping[str, str], shares: Mapping[str, float],
                main: str, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """How often to use every document so that domains have the given shares of all tokens.

    Returns the id, ``key`` (a hash of id and text), ``tokens`` (words), ``posteriors`` (in the order of
    ``domains``), ``rate`` and ``copies``, the rate rounded up or down by a hash of the document, so
    that the expected number of copies is the rate. The domain ``main`` keeps its size; the others
    are thinned or repeated. Null and empty texts have no tokens and no part in the fit. Without any
    label all domains are equally likely. Repeated rows get equal rates.
    """
    texts = docs.select(docs[id_column].alias("id"), docs[text_column].alias("text"))
    model = learn_domains(texts, labels, domains, id_column)
    members = stored(model.add_posteriors(read_evidence(texts)), "members")
    pull = fit_rates(members, [shares[d] for d in model.domains], model.domains.index(main))
    chance = F.pmod(F.xxhash64("key"), F.lit(1 << 30)) / float(1 << 30)
    return (members.withColumn("rate", rate(pull))
            .withColumn("copies", F.floor(F.col("rate") + chance).cast("int"))
            .withColumnRenamed("id", id_column))
