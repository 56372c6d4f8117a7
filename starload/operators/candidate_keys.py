"""Finding the smallest column sets that identify a row.

A set of columns fails if two different rows agree on it.  Whatever else those
rows agree on fails with it, so one such pair rules out many sets at once.
The search keeps, for each pair found, the columns in which it differs: a key
needs a column of every such group.  The smallest sets with that property are
tested against the whole table together; those that fail bring new pairs, and
when none fails, they are all the keys there are.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Column sets that share a pass over the table; each multiplies the rows that are grouped before they are summed up.
SETS_AT_ONCE = 32
#: Pairs of rows that are looked up, at most, for each set that fails; the more, the fewer sets are left to test.
EXAMPLES = 32


def smallest_hitting_sets(groups: Iterable[frozenset[int]]) -> set[frozenset[int]]:
    """The sets that share a member with every group and lose that if any member is left out."""
    found = {frozenset()}
    for group in groups:
        hitting = {s for s in found if s & group}
        grown = {s | {member} for s in found - hitting for member in group}
        found = hitting | {s for s in grown if not any(h <= s for h in hitting)}
    return found


def _differences(table: DataFrame, sets: list[frozenset[int]]) -> dict[frozenset[int], set[frozenset[int]]]:
    """Per set that fails to identify rows, the columns in which some pairs of rows that agree on it differ.

    Only 64-bit hashes are shuffled: one of a row's values in the set and one of
    the whole row.  The few pairs that serve as examples are then looked up
    column by column, so a set never fails because two hashes happen to be equal.
    """
    def hashed(columns: Iterable[int]) -> Column:
        return F.xxhash64(*[part for i in sorted(columns) for part in (F.col(f"c{i}"), F.col(f"c{i}").isNull())])

    width = len(table.columns)
    rows = table.toDF(*[f"c{i}" for i in range(width)]).withColumn("row", hashed(range(width)))
    pairs = (rows.select("row", F.posexplode(F.array(*[hashed(s) for s in sets])).alias("at", "value"))
             .groupBy("at", "value").agg(F.min("row").alias("low"), F.max("row").alias("high")).where("low != high")
             .groupBy("at", F.pmod("low", F.lit(EXAMPLES))).agg(F.min(F.struct("low", "high")).alias("pair")).select("at", "pair.*").collect())
    if not pairs:
        return {}
    wanted = table.sparkSession.createDataFrame([(row,) for row in {row for pair in pairs for row in (pair.low, pair.high)}], "row bigint")
    cells = F.array(*[hashed([i]) for i in range(width)])
    found = dict(rows.join(F.broadcast(wanted), "row").groupBy("row").agg(F.first(cells)).collect())
    failed = {}
    for at, low, high in pairs:
        differing = frozenset(i for i, (a, b) in enumerate(zip(found[low], found[high])) if a != b)
        if not differing & sets[at]:
            failed.setdefault(sets[at], set()).add(differing)
    return failed


def candidate_keys(table: DataFrame) -> list[list[str]]:
    """The column sets that identify a row and from which no column can be left out.

    Identical rows count once, and NULL equals NULL.  A table without rows has
    no keys.  Tables may have up to 62 columns.
    """
    if len(table.columns) > 62:
        raise ValueError("keys are searched in tables of up to 62 columns")
    if table.isEmpty():
        return []
    groups, keys = [frozenset(range(len(table.columns)))], set()
    while untested := smallest_hitting_sets(groups) - keys:
        tested = sorted(untested, key=sorted)[:SETS_AT_ONCE]
        failed = _differences(table, tested)
        keys.update(s for s in tested if s not in failed)
        # The fewer columns differ, the more sets a pair rules out.
        pairs = set(groups).union(*failed.values())
        groups = [p for p in pairs if not any(other < p for other in pairs)]
    return [[table.columns[i] for i in sorted(key)] for key in sorted(keys, key=lambda k: (len(k), sorted(k)))]
