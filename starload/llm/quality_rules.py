"""Quality rules kept as a bitmask ledger.

Every rule is evaluated once per document.  The ledger keeps what was
measured and one bit for each rule that failed, so that policies (named,
versioned sets of rules) can be applied, compared and ablated later with
bitwise operations, without reading a text again.

Defined results: a NULL or wordless text measures 0 everywhere; it fails
``too_short`` and no rule on a share.  Repeated rows are judged alike, each
on its own.  Other columns never take part and pass through unchanged.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starload.llm.words import unused_name, word_array

WINDOW = 5
SYMBOLS = "#*$%&|<>"


@dataclass(frozen=True)
class Rule:
    """A named test on the measurements; ``fails`` gives a boolean column."""

    name: str
    fails: Callable[[Column], Column]


@dataclass(frozen=True)
class Policy:
    """A version of what is required: a document is kept if it passes all the rules named."""

    version: str
    rules: tuple[str, ...]


RULES = (
    Rule("too_short", lambda m: m.n_words < 10),
    Rule("repeated_words", lambda m: 100 * m.n_repeat_words > 20 * m.n_words),
    Rule("symbols", lambda m: 100 * m.n_symbols > 20 * m.n_words),
    Rule("repeated_lines", lambda m: 100 * m.n_dup_lines > 60 * m.n_lines),
    Rule("odd_word_length", lambda m: (m.word_chars < 2 * m.n_words) | (m.word_chars > 20 * m.n_words)),
    Rule("shouting", lambda m: 100 * m.n_upper > 40 * m.word_chars),
)
BASE_POLICY = Policy("base-1", ("too_short", "repeated_words"))
STRICT_POLICY = Policy("web-1", tuple(rule.name for rule in RULES))


def _let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once per row, however often ``use`` refers to it."""
    return F.transform(F.array(value), use)[0]


def _repeated_words(words: Column) -> Column:
    """Words that lie in a run of ``WINDOW`` words found twice or more in the text.

    The runs are hashed; most texts repeat none, which a distinct count
    shows.  Otherwise the hashes are sorted with their positions, so that
    equal runs stand side by side, and the positions of repeated runs, in
    order, each add the words that the previous one did not cover.
    """
    def covered(at: Column) -> Column:
        gaps = F.transform(at, lambda p, i: F.least(F.lit(WINDOW), F.coalesce(F.get(at, i + 1) - p, F.lit(WINDOW))))
        return F.aggregate(gaps, F.lit(0).cast("bigint"), lambda total, gap: total + gap)

    def repeated(runs: Column) -> Column:
        placed = F.sort_array(F.transform(runs, lambda h, i: F.struct(h.alias("h"), i.alias("at"))))
        return _let(placed, lambda p: F.sort_array(F.transform(
            F.filter(p, lambda run, i: (run["h"] == F.get(p, i - 1)["h"]) | (run["h"] == F.get(p, i + 1)["h"])),
            lambda run: run["at"])))

    runs = F.transform(F.sequence(F.lit(0), F.size(words) - WINDOW),
                       lambda i: F.xxhash64(*[F.get(words, i + k) for k in range(WINDOW)]))
    none = F.lit(0).cast("bigint")
    return F.when(F.size(words) > WINDOW, _let(runs, lambda r: F.when(F.size(F.array_distinct(r)) == F.size(r), none)
                                               .otherwise(_let(repeated(r), covered)))).otherwise(none)


def measurements(text: Column) -> Column:
    """A struct of all measurements of a text."""
    whole = F.coalesce(text, F.lit(""))
    lines = F.filter(F.split(whole, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))

    def only(others: str) -> Column:
        """How many characters are left without the runs of others, which ``others`` matches."""
        return F.length(F.regexp_replace(whole, others, "")).cast("bigint")

    return _let(word_array(text), lambda words: _let(lines, lambda kept: F.struct(
        F.size(words).cast("bigint").alias("n_words"),
        F.length(F.array_join(words, "")).cast("bigint").alias("word_chars"),
        only(f"[^{SYMBOLS}]+").alias("n_symbols"),
        (F.size(kept) - F.size(F.array_distinct(kept))).cast("bigint").alias("n_dup_lines"),
        _repeated_words(words).alias("n_repeat_words"),
        F.size(kept).cast("bigint").alias("n_lines"),
        only(r"\P{Lu}+").alias("n_upper"))))


def ledger_entry(text: Column, rules: Sequence[Rule] = RULES) -> Column:
    """A struct of the measurements and ``failed``, with bit i set if rule i failed."""
    def judged(m: Column) -> Column:
        bits = F.lit(0).cast("bigint")
        for i, rule in enumerate(rules):
            bits = bits.bitwiseOR(F.when(rule.fails(m), F.lit(1 << i)).otherwise(F.lit(0)).cast("bigint"))
        return F.struct(m.alias("measured"), bits.alias("failed"))
    return _let(measurements(text), judged)


def mask(policy: Policy, rules: Sequence[Rule] = RULES) -> int:
    """The bits of a policy's rules."""
    names = [rule.name for rule in rules]
    return sum(1 << names.index(name) for name in policy.rules)


def passes(failed: Column, policy: Policy, rules: Sequence[Rule] = RULES) -> Column:
    """Whether a document with these failure bits is kept under ``policy``."""
    return failed.bitwiseAND(F.lit(mask(policy, rules))) == 0


def build_ledger(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", rules: Sequence[Rule] = RULES) -> DataFrame:
    """One row per document: its id, every measurement and ``failed``."""
    entries = docs.select(F.col(id_col), ledger_entry(F.col(text_col), rules).alias("entry"))
    return entries.select(id_col, "entry.measured.*", "entry.failed")


def ablation(ledger: DataFrame, policy: Policy, rules: Sequence[Rule] = RULES) -> DataFrame:
    """Per rule of ``policy``: documents that fail it, and those that only it rejects.

    The documents are first counted by failure bits, so that the rest works
    on at most one row for each combination of rules.
    """
    chosen = mask(policy, rules)
    combinations = (ledger.groupBy(F.col("failed").bitwiseAND(F.lit(chosen)).alias("failed")).agg(F.count("*").alias("n")))
    each = F.array(*[F.struct(F.lit(rule.name).alias("rule"), F.lit(1 << i).cast("bigint").alias("bit"))
                     for i, rule in enumerate(rules) if rule.name in policy.rules])
    return (combinations.select("failed", "n", F.inline(each)).groupBy("rule")
            .agg(F.sum(F.when(F.col("failed").bitwiseAND(F.col("bit")) != 0, F.col("n")).otherwise(0)).alias("rejects"),
                 F.sum(F.when(F.col("failed") == F.col("bit"), F.col("n")).otherwise(0)).alias("rejects_alone")))


def keep_good(docs: DataFrame, policy: Policy = STRICT_POLICY, text_col: str = "text") -> DataFrame:
    """The rows of ``docs`` that pass ``policy``, with their columns unchanged."""
    entry = unused_name(docs, "entry")
    judged = docs.withColumn(entry, ledger_entry(F.col(text_col)))
    return judged.where(passes(F.col(entry)["failed"], policy)).drop(entry)
