"""Learned quality rules: an ordered list of threshold conjunctions over text statistics.

``text_statistics`` measures every whole text. ``learn_rules`` covers the rejected documents of a
labelled sample one rule at a time: a rule grows by the threshold that separates best, is pruned on
rows it has not seen, and takes the rows it covers out of the sample. ``verdict`` turns the list
into one conditional Spark expression that anybody can read and edit.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sitefold.llm.storage import cut, sample_rows, stored
from sitefold.llm.words import mix, powers, runs, slices, text_bytes, whole_runs, words_of

SYMBOLS = b"#*$%&|<>"

COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lines", "n_upper",
          "n_marks", "n_digits"]

# Shares that do not depend on a text's length; rules are learned on these and on n_words.
FEATURES = {
    "mean_word": "word_chars / greatest(n_words, 1)",
    "symbols": "n_symbols / greatest(n_words, 1)",
    "dup_lines": "n_dup_lines / greatest(n_lines, 1)",
    "repeats": "n_repeat_words / greatest(n_words, 1)",
    "upper": "n_upper / greatest(word_chars, 1)",
    "marks": "n_marks / greatest(n_words, 1)",
    "digits": "n_digits / greatest(word_chars, 1)",
    "words": "double(n_words)",
}


def _classes() -> dict[str, np.ndarray]:
    code = np.arange(256)
    space = np.isin(code, [9, 10, 11, 12, 13, 32])
    return {
        "word_chars": ~space & ((code & 0xC0) != 0x80),
        "n_symbols": np.isin(code, list(SYMBOLS)),
        "n_upper": (code >= 65) & (code <= 90),
        "n_marks": np.isin(code, list(b"!?")),
        "n_digits": (code >= 48) & (code <= 57),
    }


def _line_codes(data: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """One code per line of bytes; line ends have no part in it."""
    factor = 0xD6E8FEB86659FD93
    values = mix(np.arange(11, 267, dtype=np.uint64) * np.uint64(factor))
    values[10] = 0
    terms = values[data] * powers(factor, len(data))
    return np.add.reduceat(terms, starts) * powers(pow(factor, -1, 1 << 64), len(data))[starts]


def _twice(codes: np.ndarray) -> np.ndarray:
    """Which codes occur twice or more."""
    order = np.sort(codes)
    again = order[1:][order[1:] == order[:-1]]
    if not len(again):
        return np.zeros(len(codes), dtype=bool)
    at = np.minimum(np.searchsorted(again, codes), len(again) - 1)
    return again[at] == codes


def _measure(texts: pa.Array) -> list[np.ndarray]:
    words = words_of(texts)
    data, bounds, n = words.data, words.bounds, len(texts)
    out = {name: np.zeros(n, np.int64) for name in COUNTS}
    out["n_words"] = words.counts
    if len(data):
        for name, member in _classes().items():
            total = np.concatenate([[0], np.cumsum(member[data], dtype=np.int64)])
            out[name] = np.diff(total[bounds])
        if len(words.codes):
            line_start = np.unique(np.concatenate([np.flatnonzero(data == 10) + 1, bounds[:-1]]))
            line_start = line_start[line_start < len(data)]
            first = np.searchsorted(words.starts, line_start)
            filled = first < np.searchsorted(words.starts, np.append(line_start[1:], len(data)))
            text = np.searchsorted(bounds, line_start, side="right") - 1
            lines = mix(_line_codes(data, line_start)) ^ mix(text.astype(np.uint64))
            lines, text = lines[filled], text[filled]
            out["n_lines"] = np.bincount(text, minlength=n)
            _, once = np.unique(lines, return_index=True)
            out["n_dup_lines"] = out["n_lines"] - np.bincount(text[once], minlength=n)
        at = whole_runs(words, 3)
        if len(at):
            owner = words.text_of
            again = at[_twice(runs(words.codes, 3)[at] ^ mix(owner[at].astype(np.uint64)))]
            inside = np.zeros(len(words.codes), dtype=bool)
            for k in range(3):
                inside[again + k] = True
            out["n_repeat_words"] = np.bincount(owner[inside], minlength=n)
    return [out[name] for name in COUNTS]


def text_statistics(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """The counts of ``COUNTS`` for every whole text.

    ``word_chars`` counts characters in words, ``n_symbols`` those of ``SYMBOLS``, ``n_lines`` lines
    with a word, ``n_dup_lines`` those equal to an earlier one, ``n_repeat_words`` the words in runs
    of three that occur twice or more in the text. A null text counts as empty (all counts 0).
    """
    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            counts = _measure(batch.column("text"))
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), *(pa.array(c, pa.int64()) for c in counts)], [id_column, *COUNTS])

    return (docs.select(docs[id_column].cast("long").alias("id"), docs[text_column].alias("text"))
            .mapInArrow(measure, ", ".join(f"{c} long" for c in [id_column, *COUNTS])))


class Test(NamedTuple):
    """``feature`` at least (or at most) ``limit``."""

    feature: str
    at_least: bool
    limit: float

    def holds(self, values: dict[str, np.ndarray]) -> np.ndarray:
        x = values[self.feature]
        return x >= self.limit if self.at_least else x <= self.limit

    def column(self) -> Column:
        x = F.expr(FEATURES[self.feature])
        return x >= F.lit(self.limit) if self.at_least else x <= F.lit(self.limit)


def _covered(rule: list[Test], values: dict[str, np.ndarray], n: int) -> np.ndarray:
    out = np.ones(n, dtype=bool)
    for test in rule:
        out &= test.holds(values)
    return out


def _best_test(values: dict[str, np.ndarray], bad: np.ndarray) -> tuple[float, Test | None]:
    """The test with the highest information gain for finding ``bad`` rows (FOIL's measure)."""
    p0, best, found = bad.mean(), 0.0, None
    for feature, x in values.items():
        order = np.argsort(x, kind="stable")
        y, xs = bad[order], x[order]
        last = np.append(xs[1:] != xs[:-1], True)
        below, count = np.cumsum(y)[last], np.flatnonzero(last) + 1
        edges = xs[last]
        for at_least in (False, True):
            hits = bad.sum() - below[:-1] if at_least else below[:-1]
            rows = len(y) - count[:-1] if at_least else count[:-1]
            if not len(rows):
                continue
            gain = hits * (np.log2(np.maximum(hits, 1e-9) / rows) - np.log2(p0))
            k = int(np.argmax(gain))
            if gain[k] > best + 1e-9:
                middle = float((edges[k] + edges[k + 1]) / 2)
                best, found = float(gain[k]), Test(feature, at_least, middle)
    return best, found


def fit_rules(values: dict[str, np.ndarray], bad: np.ndarray, max_rules: int = 12,
              max_tests: int = 4, min_precision: float = 0.9) -> list[list[Test]]:
    """Sequential covering of the ``bad`` rows; every third row is kept back for pruning.

    It stops where a new rule is right about fewer than ``min_precision`` of the rows kept back.
    """
    rules: list[list[Test]] = []
    left = np.ones(len(bad), dtype=bool)
    held = np.arange(len(bad)) % 3 == 2
    pick = lambda mask: {k: v[mask] for k, v in values.items()}
    while len(rules) < max_rules:
        grow, check = left & ~held, left & held
        if not bad[grow].any() or not bad[check].any():
            break
        rule, inside = [], grow.copy()
        while len(rule) < max_tests and not bad[inside].all():
            _, test = _best_test(pick(inside), bad[inside])
            if test is None:
                break
            rule.append(test)
            inside &= test.holds(values)
        worth = []
        for k in range(1, len(rule) + 1):
            hit = _covered(rule[:k], pick(check), int(check.sum()))
            right = int(bad[check][hit].sum())
            worth.append(((2 * right - int(hit.sum())) / max(1, int(hit.sum())), right, -k))
        if not worth:
            break
        (value, _, length) = max(worth)
        if (value + 1) / 2 < min_precision:
            break
        rule = rule[:-length]
        rules.append(rule)
        left &= ~_covered(rule, values, len(bad))
    return rules


def learn_rules(statistics: DataFrame, labels: DataFrame, id_column: str = "doc_id",
                label_column: str = "quality", max_rows: int = 20_000) -> list[list[Test]]:
    """Rules that find documents labelled 0, from at most ``max_rows`` labelled documents.

    The sample is taken by a hash of the id, so it is the same in every run. Rows without an id or a
    label teach nothing; without labelled documents of both kinds there are no rules.
    """
    wanted = (labels.filter(F.col(label_column).isNotNull())
              .groupBy(F.col(id_column).cast("long").alias("_id")).agg(F.min(label_column).alias("_label")))
    known = stored(statistics.join(wanted, statistics[id_column] == wanted["_id"])
                   .select("_id", "_label", *(F.expr(e).alias(k) for k, e in FEATURES.items())), "labelled")
    rows = sample_rows(known, "_id", max_rows).toPandas()
    if rows["_label"].nunique() < 2:
        return []
    return fit_rules({k: rows[k].to_numpy(float) for k in FEATURES}, (rows["_label"] == 0).to_numpy())


def verdict(rules: list[list[Test]]) -> Column:
    """False for a row that a rule covers, else true; the first rule that fits decides."""
    out = None
    for rule in rules:
        fits = rule[0].column()
        for test in rule[1:]:
            fits = fits & test.column()
        out = F.when(fits, F.lit(False)) if out is None else out.when(fits, F.lit(False))
    return F.lit(True) if out is None else out.otherwise(F.lit(True))


def judge_quality(docs: DataFrame, labels: DataFrame, min_words: int = 50,
                  max_repeat_percent: int = 50) -> DataFrame:
    """Statistics of every document with ``base_failed`` and ``kept``.

    ``base_failed``: fewer than ``min_words`` words, or more than ``max_repeat_percent`` percent of
    them repeat. Other documents are kept unless a rule learned from ``labels`` (``doc_id``,
    ``quality`` 0 or 1) rejects them. Null and empty texts fail; repeated rows are each judged.
    """
    statistics = cut(text_statistics(docs))
    rules = learn_rules(statistics, labels)
    failed = ((F.col("n_words") < min_words)
              | (100 * F.col("n_repeat_words") > max_repeat_percent * F.col("n_words")))
    return (statistics.withColumn("base_failed", failed)
            .withColumn("kept", ~F.col("base_failed") & verdict(rules)))
