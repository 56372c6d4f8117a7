"""Quality measurements against a plain count, policies and ablations."""

from __future__ import annotations

import re
from collections import Counter

from pyspark.sql import functions as F

from starload.llm import quality_rules as q
from tests.llm.corpus import ODD_ROWS, documents, words


def counted(text: str | None) -> tuple[int, ...]:
    text = text or ""
    found = re.findall(r"[^\x20\x09-\x0D]+", text)
    runs = [tuple(found[i:i + 5]) for i in range(len(found) - 4)]
    often, covered, seen, repeated = Counter(runs), set(), set(), 0
    for i, run in enumerate(runs):
        if often[run] > 1:
            covered |= set(range(i, i + 5))
    for line in text.split("\n"):
        if re.search(r"[^\x20\x09-\x0D]", line):
            repeated += line in seen
            seen.add(line)
    return len(found), sum(map(len, found)), len(re.findall(r"[#*$%&|<>]", text)), repeated, len(covered)


def test_measurements_match_a_plain_count(spark):
    passage = " ".join(words(9, 1))
    rows = [*ODD_ROWS, (20, f"{passage} x {passage}\n{passage}\nend\nend\n\n"), (21, "a a a a a a a b"), (22, "# * a|b <c> $5 &")]
    expected = sorted(counted(text) for _, text in rows)
    ledger = q.build_ledger(documents(spark, rows))
    got = ledger.select("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words").collect()
    assert sorted(map(tuple, got)) == expected


def test_policies_read_the_same_ledger(spark):
    rows = [(1, "too short"), (2, " ".join(words(200, 2))), (3, "over and " * 30), (4, None)]
    ledger = q.build_ledger(documents(spark, rows))
    def kept(policy):
        return {r.doc_id for r in ledger.where(q.passes(F.col("failed"), policy)).collect()}
    assert kept(q.BASE_POLICY) == {2}
    assert kept(q.Policy("short-only", ("too_short",))) == {2, 3}
    alone = {r.rule: (r.rejects, r.rejects_alone) for r in q.ablation(ledger, q.BASE_POLICY).collect()}
    assert alone == {"too_short": (2, 2), "repeated_words": (1, 1)}


def test_keeping_leaves_columns_alone_and_takes_empty_tables(spark):
    docs = documents(spark, [(2, " ".join(words(200, 2))), (3, "short")])
    assert q.keep_good(docs).collect() == docs.where("doc_id = 2").collect()
    assert q.keep_good(docs.where("false")).count() == 0 and q.ablation(q.build_ledger(docs.where("false")), q.BASE_POLICY).count() == 0
