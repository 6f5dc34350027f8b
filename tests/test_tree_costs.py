"""Test the cost of tree training: rows aggregated, passes over the data and bytes transferred."""

import pickle
import platform
import subprocess
import sys
from dataclasses import replace
from pathlib import Path

import numpy as np
import pytest
from pyspark import RDD, cloudpickle

from hearthline.models.candidates import CANDIDATES
from hearthline.models.trees import boosting, forest
from hearthline.models.trees.binning import BinnedRows
from hearthline.models.trees.histograms import Histograms
from hearthline.models.trees.nodes import route
from hearthline.models.trees.pages import Layout
from hearthline.workers import enable_pickle_by_value

ROWS = 24_000
WIDTHS = (256, 256, 40, 6, 3, 2, 2, 1)


@pytest.fixture(scope="module")
def rows(spark):
    """Generate synthetic binned rows in 12 partitions, with a target made of one large step and two linear terms."""
    enable_pickle_by_value()
    rng = np.random.default_rng(0)
    ids = rng.integers(1 << 62, size=ROWS)
    bin_indices = rng.integers(WIDTHS, size=(ROWS, len(WIDTHS)))
    targets = (
        900.0 * bin_indices[:, 5]
        + 2 * bin_indices[:, 0]
        + 5 * bin_indices[:, 2]
        + rng.normal(size=ROWS)
    )
    block = ids, bin_indices.astype(np.uint8), targets - targets.mean()
    blocks_rdd = spark.sparkContext.parallelize(
        list(zip(*(np.split(array, 12) for array in block))), 12
    )
    bin_edges = [np.arange(num_bins - 1) for num_bins in WIDTHS]
    return BinnedRows(
        blocks_rdd,
        tuple(array[::8] for array in block),
        None,
        bin_edges,
        ROWS,
        "price",
        0.0,
        (0.0, 1.0),
    )


@pytest.fixture
def collected(monkeypatch):
    """Record the serialized bytes that each job returns to the driver."""
    sizes, original_collect = [], RDD.collect

    def collect_spy(rdd: RDD) -> list:
        sizes.append(len(pickle.dumps(result := original_collect(rdd))))
        return result

    monkeypatch.setattr(RDD, "collect", collect_spy)
    return sizes


@pytest.fixture
def received(monkeypatch):
    """Record the serialized size of each result sent to the driver, including any code pickled with it."""
    sizes, original_collect = [], RDD.collect

    def collect_spy(rdd: RDD) -> list:
        results = original_collect(rdd)
        sizes.extend(len(cloudpickle.dumps(result)) for result in results)
        return results

    monkeypatch.setattr(RDD, "collect", collect_spy)
    return sizes


def test_boosting_aggregates_at_most_half_of_rows_per_pass_below_root(
    rows, monkeypatch
):
    row_counts = []
    original_tally = boosting._Residuals.tally

    def tally_spy(*args):
        histograms = original_tally(*args)
        row_counts.append(histograms.tallies.real.sum() / len(WIDTHS))
        return histograms

    monkeypatch.setattr(boosting._Residuals, "tally", tally_spy)
    (tree,) = boosting.boost(rows, trees=1, depth=4, rate=0.05, leaf_penalty=0)
    assert (
        row_counts[0] == tree["rows"][16:].sum() == ROWS
        and max(row_counts[1:]) <= ROWS / 2
    )


def test_predictable_root_split_needs_no_extra_pass(rows, collected):
    trees = list(boosting.boost(rows, trees=5, depth=2, rate=0.05, leaf_penalty=0))
    assert [tree["rows"][4:].sum() for tree in trees] == [ROWS] * 5 and len(
        collected
    ) == 6


def test_rows_shuffled_for_subtrees_are_shared_across_trees(rows, monkeypatch):
    shuffled_row_counts = []
    original_group_by_key = RDD.groupByKey

    def group_by_key_spy(rdd: RDD, num_partitions: int) -> RDD:
        shuffled_row_counts.append(rdd.map(lambda pair: len(pair[1][0])).sum())
        return original_group_by_key(rdd, num_partitions)

    monkeypatch.setattr(RDD, "groupByKey", group_by_key_spy)
    monkeypatch.setattr(type(rows.blocks.context), "defaultParallelism", 4)
    forest.grow_forest(rows, trees=40, depth=6, seed=7)
    assert 0 < sum(shuffled_row_counts) < 6 * ROWS


def test_histogram_bytes_sent_to_driver_stay_bounded_with_many_partitions(
    rows, collected, monkeypatch
):
    monkeypatch.setattr(boosting, "_MIN_TASK_ROWS", 1, raising=False)
    (tree,) = boosting.boost(rows, trees=1, depth=5, rate=0.05, leaf_penalty=0)
    assert tree["rows"][32:].sum() == ROWS and sum(collected) < 31 * sum(WIDTHS) * 12


def test_histogram_sent_to_driver_contains_only_bins(rows, received):
    (tree,) = boosting.boost(rows, trees=1, depth=3, rate=0.05, leaf_penalty=0)
    assert tree["rows"][8:].sum() == ROWS and max(received) < sum(WIDTHS) * 12


@pytest.mark.parametrize("partitions", [3, 6, 12])
def test_collected_histogram_count_is_independent_of_partition_count(
    rows, received, monkeypatch, partitions
):
    monkeypatch.setattr(boosting, "_MIN_TASK_ROWS", 1)
    coalesced_rows = replace(rows, blocks=rows.blocks.coalesce(partitions))
    (tree,) = boosting.boost(
        coalesced_rows, trees=1, depth=3, rate=0.05, leaf_penalty=0
    )
    assert tree["rows"][8:].sum() == ROWS and len(received) == 4


def test_only_aggregated_rows_are_routed_through_fitted_trees(rows, monkeypatch):
    (tree,) = boosting.boost(rows, trees=1, depth=2, rate=0.5, leaf_penalty=0)
    (_, bin_indices, targets), layout, routed_counts, original_leaf_numbers = (
        rows.sample,
        Layout(rows.widths),
        [],
        boosting.leaf_numbers,
    )

    def leaf_numbers_spy(tree, columns):
        routed_counts.append(len(columns[0]))
        return original_leaf_numbers(tree, columns)

    monkeypatch.setattr(boosting, "leaf_numbers", leaf_numbers_spy)
    nodes = np.array([5])
    node_targets = targets[route(tree, bin_indices) == 5]
    partial_histograms = boosting._tally(
        layout, 0.5, [tree], tree, nodes, [(layout.pack(bin_indices), targets)]
    )
    total = Histograms.summed(
        nodes, rows.widths, partial_histograms
    ).tallies.sum() / len(WIDTHS)
    assert routed_counts == [len(node_targets)] == [
        total.real
    ] and total.imag == pytest.approx((node_targets - 0.5 * tree["value"][5]).sum())


def test_forest_aggregates_at_most_half_of_bootstrap_samples_below_roots(
    spark, rows, monkeypatch
):
    aggregated_count = spark.sparkContext.accumulator(0.0)
    original_add_rows = forest.add_rows

    def add_rows_spy(*args):
        aggregated_count.add(float(args[-1].real.sum()))
        original_add_rows(*args)

    monkeypatch.setattr(forest, "add_rows", add_rows_spy)
    cached_before = spark.sparkContext._jsc.getPersistentRDDs().size()
    trees = forest.grow_forest(rows, trees=3, depth=4, seed=7, branch_rows=1)
    sample_count = sum(tree["rows"][16:].sum() for tree in trees)
    assert sample_count < aggregated_count.value <= sample_count + 3 * sample_count / 2
    assert spark.sparkContext._jsc.getPersistentRDDs().size() <= cached_before


def test_longer_pass_does_not_increase_page_faults():
    script = f"""if True:
        import resource
        import numpy as np
        from hearthline.models.trees import boosting, nodes, pages

        layout = pages.Layout(np.array({WIDTHS}))
        page = np.ones((len(layout.groups), 100_000), np.uint8), np.ones(100_000)
        for count in (2, 50):
            before = resource.getrusage(resource.RUSAGE_SELF).ru_minflt
            list(boosting._tally(layout, 0.1, [], nodes.seedling(1), np.array([1]), [page] * count))
            print(resource.getrusage(resource.RUSAGE_SELF).ru_minflt - before)
    """
    # Use a fresh process: this one has already freed large memory blocks, which would skew the page fault counts.
    output = subprocess.check_output(
        [sys.executable, "-c", script], cwd=Path(__file__).parents[1]
    )
    short_pass_faults, long_pass_faults = map(int, output.split())
    assert long_pass_faults < short_pass_faults or platform.libc_ver()[0] != "glibc"


def test_deep_model_sends_fewer_bytes_to_driver_when_input_exceeds_two_partitions(
    rows, received, monkeypatch
):
    monkeypatch.setattr(boosting, "_MIN_TASK_ROWS", 1)
    candidate = CANDIDATES["deep_boosting"]
    base_rdd = rows.blocks.coalesce(2)
    bytes_sent = []
    for copies in (1, 4):
        scaled_rows = replace(
            rows,
            blocks=base_rdd.context.union([base_rdd] * copies),
            count=ROWS * copies,
        )
        trees = list(
            boosting.boost(
                scaled_rows, 2, candidate.depth, candidate.rate, candidate.leaf_penalty
            )
        )
        assert [tree["rows"][1] for tree in trees] == [scaled_rows.count] * 2
        bytes_sent.append(sum(received))
        received.clear()
    assert bytes_sent[1] < 0.6 * bytes_sent[0]
