"""Quality rules learned from labelled documents.

Every document is described by a few counts.  Sequential covering turns labelled
counts into a decision list: it grows a conjunction of thresholds that covers
rejected documents only, prunes it on documents it has not seen, sets aside what
it covers and starts again.  The list reads like hand-written rules and runs as one
ordered Spark conditional expression.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from logtally.llm.common import WHITE_SPACE, as_row

SYMBOLS = "#*$%&|<>"
COUNTS = (
    "n_words",  # runs of characters other than white space
    "word_chars",  # code points in words
    "n_symbols",  # characters of SYMBOLS
    "n_dup_lines",  # lines with a word that equal an earlier line
    "n_repeat_words",  # words in three-word windows that occur twice or more
    "n_capitals",  # letters A to Z
    "n_digits",  # digits 0 to 9
    "n_exclamations",  # exclamation marks
)
_CAPITALS = bytes(range(ord("A"), ord("Z") + 1))
_DIGITS = bytes(range(ord("0"), ord("9") + 1))


def _repeated_words(words: list[bytes]) -> int:
    windows = list(zip(words, words[1:], words[2:], strict=False))
    if len(set(windows)) == len(windows):
        return 0
    seen = Counter(windows)
    total = end = 0
    for i, window in enumerate(windows):
        if seen[window] > 1:
            total += i + 3 - max(i, end)
            end = i + 3
    return total


def count_text(text: str | None) -> tuple[int, ...]:
    """The COUNTS of one whole text; a null text counts like an empty one."""
    text = text or ""
    raw = text.encode()
    words = raw.split()
    lines = [line for line in text.split("\n") if line.strip(WHITE_SPACE)]
    return (
        len(words),
        len(text) - sum(map(text.count, WHITE_SPACE)),
        sum(map(text.count, SYMBOLS)),
        len(lines) - len(set(lines)),
        _repeated_words(words),
        len(raw) - len(raw.translate(None, _CAPITALS)),
        len(raw) - len(raw.translate(None, _DIGITS)),
        text.count("!"),
    )


def text_counts(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per row of ``docs``: ``doc_id`` and the COUNTS of its text, as longs."""
    narrow = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).cast("string").alias("text"))
    schema = T.StructType([narrow.schema["doc_id"], *[T.StructField(c, T.LongType()) for c in COUNTS]])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = np.array([count_text(t.as_py()) for t in batch.column(1)], dtype=np.int64)
            columns = [pa.array(c) for c in rows.reshape(-1, len(COUNTS)).T]
            yield pa.RecordBatch.from_arrays([batch.column(0), *columns], ["doc_id", *COUNTS])

    return narrow.mapInArrow(count, schema)


def measures() -> dict[str, Column]:
    """What the rules compare: shares that do not grow with a text's length."""

    def per(count: str, of: str) -> Column:
        return F.col(count) / F.greatest(F.col(of), F.lit(1))

    return {
        "symbols_per_word": per("n_symbols", "n_words"),
        "repeated_share": per("n_repeat_words", "n_words"),
        "copied_lines_per_word": per("n_dup_lines", "n_words"),
        "chars_per_word": per("word_chars", "n_words"),
        "capitals_per_char": per("n_capitals", "word_chars"),
        "digits_per_char": per("n_digits", "word_chars"),
        "exclamations_per_word": per("n_exclamations", "n_words"),
    }


@dataclass(frozen=True)
class Condition:
    measure: str
    above: bool
    threshold: float

    def column(self) -> Column:
        value = measures()[self.measure]
        return value >= self.threshold if self.above else value < self.threshold

    def __str__(self) -> str:
        return f"{self.measure} {'>=' if self.above else '<'} {self.threshold:.4g}"


Rule = tuple[Condition, ...]


def _holds(c: Condition, x: np.ndarray, names: list[str]) -> np.ndarray:
    value = x[:, names.index(c.measure)]
    return value >= c.threshold if c.above else value < c.threshold


def _covers(rule: Rule, x: np.ndarray, names: list[str]) -> np.ndarray:
    out = np.ones(len(x), dtype=bool)
    for c in rule:
        out &= _holds(c, x, names)
    return out


def _grow(x: np.ndarray, y: np.ndarray, names: list[str], max_conditions: int) -> Rule:
    """Add the threshold with the highest information gain until no kept document is covered."""
    rule: Rule = ()
    inside = np.ones(len(x), dtype=bool)
    while len(rule) < max_conditions and (~y[inside]).any() and y[inside].any():
        bad, all_ = y[inside].sum(), inside.sum()
        best: tuple[float, Condition | None] = (1e-9, None)
        for k, name in enumerate(names):
            for threshold in np.unique(np.quantile(x[inside & y, k], np.linspace(0, 1, 65))):
                for above in (True, False):
                    hit = (x[inside, k] >= threshold) == above
                    p, n = (hit & y[inside]).sum(), hit.sum()
                    gain = p * (np.log2(p / n) - np.log2(bad / all_)) if p else 0.0
                    if gain > best[0]:
                        best = (gain, Condition(name, above, float(threshold)))
        if best[1] is None:
            break
        rule += (best[1],)
        inside &= _holds(best[1], x, names)
    return rule


def _prune(rule: Rule, x: np.ndarray, y: np.ndarray, names: list[str]) -> tuple[Rule, int, int]:
    """The beginning of the rule that separates unseen documents best, and whom it covers there."""
    found = []
    for end in range(1, len(rule) + 1):
        hit = _covers(rule[:end], x, names)
        p, n = int((hit & y).sum()), int((hit & ~y).sum())
        found.append(((p - n) / max(p + n, 1), -end, p, n))
    _, end, p, n = max(found)
    return rule[:-end], p, n


def learn_rules(
    x: np.ndarray,
    rejected: np.ndarray,
    names: list[str],
    min_precision: float = 0.97,
    min_covered: int = 5,
    max_rules: int = 16,
    max_conditions: int = 4,
    seed: int = 0,
) -> list[Rule]:
    """An ordered list of conjunctions; a document that meets one is rejected.

    ``x`` has a row per labelled document and a column per name.  Learning stops
    when a pruned rule is right about fewer than ``min_precision`` of the unseen
    documents it covers, or covers fewer than ``min_covered`` rejected ones.
    """
    rules: list[Rule] = []
    rng = np.random.default_rng(seed)
    while len(rules) < max_rules and rejected.any():
        part = rng.random(len(x)) < 2 / 3
        rule = _grow(x[part], rejected[part], names, max_conditions)
        if not rule:
            break
        rule, p, n = _prune(rule, x[~part], rejected[~part], names)
        if p < min_covered or p < min_precision * (p + n):
            break
        rules.append(rule)
        left = ~_covers(rule, x, names)
        x, rejected = x[left], rejected[left]
    return rules


def verdict(rules: list[Rule]) -> Column:
    """The position (from 1) of the first rule that a document meets, or null."""
    out = F.lit(None).cast("int")
    for i, rule in reversed(list(enumerate(rules, 1))):
        met = rule[0].column()
        for c in rule[1:]:
            met &= c.column()
        out = F.when(met, F.lit(i)).otherwise(out)
    return out


def rules_from_labels(
    docs: DataFrame,
    labels: DataFrame,
    max_labels: int = 20_000,
    doc_id: str = "doc_id",
    text: str = "text",
    label: str = "quality",
) -> list[Rule]:
    """Learn from at most ``max_labels`` labelled documents, picked by a hash of their id.

    A label of 0 marks a document to reject, any other number one to keep.  Without
    labels there are no rules, and nothing is rejected.
    """
    known = (
        labels.select(F.col(doc_id).alias("_id"), (F.col(label) == 0).alias("_bad"))
        .where("_id is not null and _bad is not null")
        .orderBy(F.xxhash64("_id"), "_id", "_bad")
        .limit(max_labels)
    )
    narrow = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"))
    found = narrow.join(F.broadcast(known), F.col("doc_id") == F.col("_id"), "left_semi")
    counted = text_counts(found).join(F.broadcast(known), F.col("doc_id") == F.col("_id"))
    columns = measures()
    table = counted.select("_id", "_bad", *[c.alias(n) for n, c in columns.items()]).toPandas()
    if table.empty:
        return []
    table = table.sort_values(list(table.columns), ignore_index=True)
    return learn_rules(table[list(columns)].to_numpy(float), table["_bad"].to_numpy(bool), list(columns))


def judge_documents(
    docs: DataFrame, rules: list[Rule], doc_id: str = "doc_id", text: str = "text"
) -> DataFrame:
    """One row per row of ``docs``: its counts, ``base_failed``, ``kept`` and ``rule``.

    ``base_failed`` is true for texts under 50 words and for those with more than
    half of their words in repeated passages.  ``kept`` is false for these and for
    texts that meet a rule; ``rule`` is that rule's position.  Null and empty texts
    have no words and fail.  Repeated rows are judged alike, and other columns
    of ``docs`` are not read.
    """
    failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    return (
        text_counts(docs, doc_id, text)
        .select("*", failed.alias("base_failed"), verdict(rules).alias("rule"))
        .select(
            "doc_id",
            *COUNTS[:5],
            "base_failed",
            (~F.col("base_failed") & F.col("rule").isNull()).alias("kept"),
            "rule",
            *COUNTS[5:],
        )
    )


def keep_good(docs: DataFrame, rules: list[Rule], doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """The rows of ``docs`` that pass, with their columns.

    The text is judged where it is read, so no text is moved between executors.
    """

    def passes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = pc.struct_field(batch.column(0), text)
            rows = np.array([count_text(t.as_py()) for t in texts], dtype=np.int64)
            columns = [pa.array(c) for c in rows.reshape(-1, len(COUNTS)).T]
            yield pa.RecordBatch.from_arrays([batch.column(0), *columns], ["_row", *COUNTS])

    nested = docs.select(as_row(docs))
    counted = nested.mapInArrow(passes, T.StructType([*nested.schema, *[T.StructField(c, T.LongType()) for c in COUNTS]]))
    failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    return counted.where(~failed & verdict(rules).isNull()).select("_row.*")
