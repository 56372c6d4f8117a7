"""Connected components of link tables of any size."""

import random

import pytest

from starload.operators import components


def _smallest_reachable(links):
    group = {node: {node} for link in links for node in link}
    for a, b in links:
        if group[a] is not group[b]:
            group[a] |= group[b]
            for node in group[b]:
                group[node] = group[a]
    return {node: min(nodes) for node, nodes in group.items()}


@pytest.mark.parametrize("links_per_task", [7, 500_000])
def test_components_are_the_same_in_one_task_and_in_rounds(spark, monkeypatch, links_per_task):
    monkeypatch.setattr(components, "LINKS_PER_TASK", links_per_task)
    rng = random.Random(3)
    names = [f"{'é' * (i % 3)}{i}" for i in range(60)]
    links = [pair for pair in ((rng.choice(names), rng.choice(names)) for _ in range(40)) if pair[0] != pair[1]]
    found = components.connected_components(spark.createDataFrame(links * 2, "a string, b string")).collect()
    assert len(found) == len({row.node for row in found})
    assert {row.node: row.component for row in found} == _smallest_reachable(links)


def test_a_long_chain_of_few_links_takes_few_jobs(spark):
    spark.sparkContext.setJobGroup("chain", "a long chain")
    try:
        chain = spark.range(300).selectExpr("id a", "id + 1 b")
        assert {row.component for row in components.connected_components(chain).collect()} == {0}
    finally:
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    assert len(spark.sparkContext.statusTracker().getJobIdsForGroup("chain")) < 10
