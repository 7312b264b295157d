"""Tests for connected components against a reference implementation that merges sets edge by edge."""

import random

import pytest

from newsledger.operators import components
from newsledger.schemas import BIGINT, schema
from newsledger.sources import files
from tests.support import assert_rows, make_dataframe

SHUFFLED_NODES = random.Random(3).sample(range(-60, 60), 120)
GRAPHS = {
    "long chain": list(zip(SHUFFLED_NODES, SHUFFLED_NODES[1:])),
    "hub above its neighbours": [(500, node) for node in range(100)] + [(500, 3)] * 30,
    "small parts and loops": [(node, node * 7 % 45) for node in range(60)]
    + [(2**63 - 1, -(2**63))],
    "only loops": [(1, 1), (2, 2)],
}


def reference_component_roots(edges):
    component_by_node = {node: {node} for edge in edges for node in edge}
    for left, right in edges:
        merged = component_by_node[left] | component_by_node[right]
        component_by_node.update(dict.fromkeys(merged, merged))
    return [
        (node, min(component))
        for node, component in component_by_node.items()
        if node != min(component)
    ]


def assert_component_roots(spark, edges):
    edges_df = make_dataframe(
        spark,
        schema(node=BIGINT, neighbour=BIGINT),
        [{"node": a, "neighbour": b} for a, b in edges],
    )
    assert_rows(
        components.find_component_roots(edges_df),
        "node root",
        reference_component_roots(edges),
    )


@pytest.fixture
def step_sizes(monkeypatch):
    """Record the number of rows checkpointed in each iteration."""
    row_counts = []
    original_write = files.IterationCheckpointer.written

    def write_and_record_count(self, df, **aggregates):
        checkpointed_df, metrics = original_write(self, df, **aggregates)
        row_counts.append(metrics.get("edges", metrics.get("nodes")))
        return checkpointed_df, metrics

    monkeypatch.setattr(files.IterationCheckpointer, "written", write_and_record_count)
    return row_counts


@pytest.fixture
def small_portions(configure, monkeypatch):
    """Simulate a large graph by limiting each task to a few edges per batch."""
    configure("spark.sql.execution.arrow.maxRecordsPerBatch", 4)
    monkeypatch.setattr(components, "PORTION_EDGES", 8)


@pytest.mark.parametrize("edges", GRAPHS.values(), ids=GRAPHS)
def test_single_batch_of_edges_converges_in_one_iteration(spark, step_sizes, edges):
    assert_component_roots(spark, edges)
    assert len(step_sizes) == 1


@pytest.mark.parametrize("edges", GRAPHS.values(), ids=GRAPHS)
def test_root_is_minimum_node_in_component(
    spark, tmp_path, monkeypatch, small_portions, edges
):
    monkeypatch.setattr(
        files, "new_scratch_path", lambda _, purpose: str(tmp_path / purpose)
    )
    assert_component_roots(spark, edges)
    (last_checkpoint,) = tmp_path.glob("*/*")
    assert int(last_checkpoint.name.removeprefix("step-")) < 19


def test_leaf_nodes_are_pruned_from_intermediate_iterations(
    spark, small_portions, step_sizes
):
    chain = list(zip(SHUFFLED_NODES[:12], SHUFFLED_NODES[1:]))
    assert_component_roots(
        spark,
        chain + [(leaf, SHUFFLED_NODES[leaf % 3]) for leaf in range(1_000, 1_600)],
    )
    assert len(step_sizes) > 3 and max(step_sizes[1:-1]) <= len(chain)
