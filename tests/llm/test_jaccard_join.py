"""Near-duplicate groups against all pairs, and the signature tree by itself."""

from __future__ import annotations

import random
import re
import tracemalloc

import numpy as np
import pytest

from starload.llm import jaccard_join
from starload.llm.signature_tree import outline, possible_pairs, similar_links
from tests.llm.corpus import ODD_ROWS, documents, words


def shingles(text: str | None) -> set:
    lowered = re.sub("[A-Z]", lambda c: c[0].lower(), text or "")
    found = re.findall(r"[^\x20\x09-\x0D]+", lowered)
    return {tuple(found[i:i + 5]) for i in range(len(found) - 4)} if len(found) >= 5 else {tuple(found)} if found else set()


def groups_by_all_pairs(rows) -> dict:
    sets = {i: shingles(t) for i, t in rows}
    group = {i: i for i in sets}
    for a in sets:
        for b in sets:
            if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]) and group[a] != group[b]:
                low, high = sorted((group[a], group[b]))
                group = {i: low if g == high else g for i, g in group.items()}
    return {i: (len(sets[i]), group[i]) for i in sets}


def near_copies(seed: int) -> list[tuple[int, str]]:
    """Texts and copies of them with more and more changed words, on both sides of the threshold."""
    rng, rows = random.Random(seed), []
    for base in range(12):
        text = words(rng.choice([4, 12, 60, 200]), seed * 100 + base)
        for _ in range(rng.randint(1, 7)):
            rows.append((len(rows) * 3 + 1, " ".join(text).upper() if rng.random() < 0.2 else " ".join(text)))
            for _ in range(rng.randint(0, 3)):
                text[rng.randrange(len(text))] = f"new{rng.random()}"
    return rows


@pytest.mark.parametrize("block", [512, 3])
def test_groups_equal_those_of_all_pairs(spark, monkeypatch, block):
    monkeypatch.setattr(jaccard_join, "BLOCK", block)  # small blocks take the path of very large cells
    rows = near_copies(1) + [(i and i + 1000, t) for i, t in ODD_ROWS if i not in (None, 6)]
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in jaccard_join.similar_groups(documents(spark, rows)).collect()}
    assert got == groups_by_all_pairs(rows)


def test_repeated_rows_null_ids_and_no_rows(spark):
    docs = documents(spark, [(6, "Same words"), (6, "same words"), (None, "same words"), (7, "same  words"), (8, None), (9, None)])
    rows = [(r.doc_id, r.n_shingles, r.component_id) for r in jaccard_join.similar_groups(docs).collect()]
    assert sorted(rows, key=repr) == sorted([(6, 1, 6), (6, 1, 6), (None, 1, 6), (7, 1, 6), (8, 0, 8), (9, 0, 9)], key=repr)
    kept = jaccard_join.keep_one_of_each_group(docs)
    assert kept.columns == docs.columns and sorted(r.doc_id or 0 for r in kept.collect()) == [6, 8, 9]
    assert jaccard_join.similar_groups(docs.where("false")).count() == 0


def test_one_row_of_each_group_stays_whatever_its_id(spark):
    rows = [(1, "first text"), (2, "First text"), (2, "second text"), (2, "second text"), (2, "third text"), (3, "third text"),
            (None, "fourth text"), (None, "Fourth text"), (None, "first text"), (None, "fifth text"), (None, None), (None, None), (4, ""), (4, "")]
    kept = jaccard_join.keep_one_of_each_group(documents(spark, rows)).collect()
    assert sorted(((r.doc_id or 0, (r.text or "").lower()) for r in kept)) == [
        (0, ""), (0, ""), (0, "fifth text"), (0, "fourth text"), (1, "first text"), (2, "second text"), (2, "third text"), (4, "")]


def test_tree_connects_exactly_the_similar_sets():
    rng = np.random.default_rng(3)
    sets = []
    for _ in range(15):
        tokens = rng.integers(0, 2 ** 63, rng.integers(1, 90), dtype=np.uint64)
        for _ in range(rng.integers(1, 9)):
            sets.append(np.unique(tokens))
            tokens = tokens.copy()
            tokens[rng.integers(0, len(tokens), 1 + len(tokens) // 20)] = rng.integers(0, 2 ** 63, dtype=np.uint64)
    def components(links):
        group = list(range(len(sets)))
        for a, b in links:
            group = [group[a] if g == group[b] else g for g in group]
        return {frozenset(i for i, g in enumerate(group) if g == x) for x in group}
    pairs = [(a, b) for a in range(len(sets)) for b in range(a)
             if 100 * len(np.intersect1d(sets[a], sets[b])) >= 75 * len(np.union1d(sets[a], sets[b]))]
    found = similar_links(sets, range(len(sets)), 75)
    assert components(found) == components(pairs) and len(found) < len(sets)


def test_tokens_move_about_once_however_many_cells_sets_share(spark, monkeypatch):
    """A large group of near copies among texts that share half of its passage but are not alike."""
    monkeypatch.setattr(jaccard_join, "BLOCK", 32)
    base, rng, moved = words(120, 9), random.Random(4), []
    rows = [(i, " ".join(base[:-1] + [f"copy{i}"])) for i in range(150)]
    rows += [(1000 + i, " ".join(base[:70] + words(50, 100 + i))) for i in range(150)]
    rng.shuffle(rows)
    links = jaccard_join._links

    def measured(tiles, sets):
        moved.append(tiles.join(sets, "node").count())
        return links(tiles, sets)

    monkeypatch.setattr(jaccard_join, "_links", measured)
    got = {r.doc_id: r.component_id for r in jaccard_join.similar_groups(documents(spark, rows)).collect()}
    assert got == {i: 0 if i < 1000 else i for i, _ in rows}
    assert sum(moved) < 3 * len(rows)


def test_rounds_handle_clusters_instead_of_their_members(spark, monkeypatch):
    """A large group of near copies in cells that hold many times the sets of one task."""
    monkeypatch.setattr(jaccard_join, "BLOCK", 16)
    base, handled = words(120, 9), []
    rows = [(i, " ".join(base[:-1] + [f"copy{i}"])) for i in range(400)]
    through = jaccard_join._through_representatives

    def measured(rows, seed):
        handled.append((rows.count(), rows.select("cell", "cluster").distinct().count()))
        return through(rows, seed)

    monkeypatch.setattr(jaccard_join, "_through_representatives", measured)
    assert {r.component_id for r in jaccard_join.similar_groups(documents(spark, rows)).collect()} == {0}
    assert handled and all(n == clusters for n, clusters in handled)


def test_near_copies_are_compared_in_little_memory():
    common = np.random.default_rng(5).integers(0, 1 << 63, 1000, dtype=np.uint64)
    sets = [np.unique(np.append(common, np.uint64(i))) for i in range(512)]
    tracemalloc.start()
    try:
        found = similar_links(sets, range(len(sets)), 75)
        peak = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert {i for link in found for i in link} == set(range(len(sets)))
    assert peak < 40 << 20


def test_sets_that_are_connected_already_are_not_paired_again():
    common = np.random.default_rng(6).integers(0, 1 << 63, 200, dtype=np.uint64)
    sets = [np.unique(np.append(common, np.uint64(i))) for i in range(100)]
    groups = np.array([0] * 60 + [1] * 39 + [2])
    a, b = possible_pairs([outline(s) for s in sets], np.array([len(s) for s in sets]), groups, 75)
    assert {tuple(sorted(pair)) for pair in zip(a.tolist(), b.tolist(), strict=True)} == {
        (i, j) for i in range(100) for j in range(i + 1, 100) if groups[i] != groups[j]}
