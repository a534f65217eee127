"""Tests for the iterative operators on inputs that require many iterations."""

import random

import numpy as np
import pytest

from tests.support.compare import tuples
from tests.support.tables import create_df
from tripweave.operators.networks import compute_shortest_paths, find_travel_basins
from tripweave.operators.weighting import fit_margins


def test_travel_basins_handle_long_chains_and_cycles(spark):
    nodes = random.Random(1).sample([f"{index:05d}" for index in range(401)], 401)
    chain = nodes[:300]
    cycle = nodes[300:400]
    isolated = nodes[400:]
    edges = [*zip(chain, chain[1:]), *zip(cycle, [*cycle[1:], cycle[20]])]
    trips_df = create_df(
        spark,
        [(*edge, "home") for edge in edges],
        "origin_commune_id string, destination_commune_id string, preceding_purpose string",
    )
    basins_df = find_travel_basins(
        trips_df, create_df(spark, [(node,) for node in nodes], "commune_id string")
    )
    expected = sorted(
        (node, min(basin), len(basin))
        for basin in (chain, cycle, isolated)
        for node in basin
    )
    assert tuples(basins_df, "commune_id", "basin_id", "basin_size") == expected


def test_shortest_paths_minimize_time_then_hop_count(spark):
    chain_edges = [(f"{node:02d}", f"{node + 1:02d}", 10.0) for node in range(8)]
    edges = [
        *chain_edges,
        ("00", "08", 81.0),
        ("00", "x", 20.0),
        ("01", "x", 10.0),
        ("unreachable", "00", 1.0),
        ("08", "00", 1.0),
    ]
    paths_df = compute_shortest_paths(
        create_df(
            spark,
            edges,
            "origin_commune_id string, destination_commune_id string, seconds double",
        ),
        create_df(spark, [("00",)], "hub_commune_id string"),
    )
    assert tuples(paths_df) == [
        *(("00", f"{node:02d}", 10 * node, node) for node in range(9)),
        ("00", "x", 20, 1),
    ]


def test_fit_margins_matches_numpy_iterative_proportional_fitting(spark):
    matrix, row_targets, column_targets = (
        np.array([[1.0, 2, 3], [4, 5, 6], [7, 8, 9]]),
        [10.0, 0, 50],
        [30.0, 20, 5],
    )
    cells = [
        (r, c, matrix[r, c], row_targets[r], column_targets[c])
        for r in range(3)
        for c in range(3)
    ]
    cells_df = create_df(
        spark,
        cells,
        "r int, c int, weight double, row_target double, column_target double",
    )
    fitted_df = fit_margins(
        cells_df, "weight", {"r": "row_target", "c": "column_target"}, 5
    )
    for _ in range(5):
        matrix *= (row_targets / np.maximum(matrix.sum(axis=1), 1e-300))[:, None]
        matrix *= column_targets / matrix.sum(axis=0)
    assert [row[2] for row in tuples(fitted_df)] == pytest.approx(
        matrix.ravel(), rel=1e-12
    )


def test_missing_weight_does_not_propagate_to_its_group(spark):
    cells_df = create_df(
        spark,
        [(1, 1.0, 10.0), (1, float("nan"), 10.0), (2, None, 5.0)],
        "g int, w double, target double",
    )
    assert tuples(fit_margins(cells_df, "w", {"g": "target"}, 2), "g", "w") == [
        (1, None),
        (1, 10),
        (2, None),
    ]
