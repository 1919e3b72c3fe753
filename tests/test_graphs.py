"""Tests for graph jobs against single-machine reference implementations."""

import random
from collections import Counter
from itertools import pairwise

import numpy as np
import pytest

from platewatch.operators import graphs
from platewatch.queries import authors, vehicles
from tests.helpers import (
    collect_multiset,
    make_df,
    report,
    make_reports_df,
    collect_rows,
    fetch_sql_rows,
    read_table_rows,
)

EDGES_SCHEMA = "source bigint, target bigint"


def fetch_mention_edges(data_dir):
    return [row[:2] for row in fetch_sql_rows(data_dir, vehicles.PLATE_MENTIONS_SQL)]


def compute_expected_components(edges):
    components = {}
    for source, target in edges:
        merged = components.get(source, {source}) | components.get(target, {target})
        components.update(dict.fromkeys(merged, merged))
    return components


def compute_expected_page_rank(edges):
    vertices = sorted({vertex for edge in edges for vertex in edge})
    index = {vertex: i for i, vertex in enumerate(vertices)}
    size = len(vertices)
    adjacency = np.zeros((size, size))
    for source, target in edges:
        adjacency[index[target], index[source]] = 1
    adjacency[:, adjacency.sum(axis=0) == 0] = 1
    coefficients = np.eye(size) - 0.85 * adjacency / adjacency.sum(axis=0)
    return dict(
        zip(vertices, np.linalg.solve(coefficients, np.full(size, 0.15 / size)))
    )


def compute_expected_k_core(pairs):
    edges = {(("author", author), ("plate", plate)) for author, plate in pairs}
    while True:
        degrees = Counter(vertex for edge in edges for vertex in edge)
        edges_to_prune = {edge for edge in edges if min(map(degrees.get, edge)) < 3}
        if not edges_to_prune:
            return Counter((*vertex, degree) for vertex, degree in degrees.items())
        edges -= edges_to_prune


def test_mention_groups(spark, data_dir):
    components = compute_expected_components(fetch_mention_edges(data_dir))
    expected = Counter(
        (vertex, min(component), len(component))
        for vertex, component in components.items()
    )
    assert collect_multiset(vehicles.mention_groups(spark, data_dir)) == expected


def test_connected_components_handles_long_chains_and_hub(spark, split_keys):
    shuffled = random.Random(1).sample(range(1000, 1400), 400)
    edges = [
        *pairwise(range(400)),
        *pairwise(shuffled),
        *((2050, n) for n in range(2000, 2100, 3)),
    ]
    expected = {
        vertex: min(component)
        for vertex, component in compute_expected_components(edges).items()
    }
    assert collect_multiset(
        graphs.connected_components(make_df(spark, EDGES_SCHEMA, edges))
    ) == Counter(expected.items())


def test_mention_rank(spark, data_dir):
    edges = fetch_mention_edges(data_dir)
    ranked = collect_rows(vehicles.mention_rank(spark, data_dir))
    scores = {vehicle: score for vehicle, _, score in ranked}
    assert scores == pytest.approx(compute_expected_page_rank(edges), rel=0.001)
    assert sum(score for *_, score in ranked) == pytest.approx(1)
    assert +Counter({row[0]: row[1] for row in ranked}) == Counter(
        target for _, target in edges
    )


def test_page_rank_converges_with_hubs_and_rank_sinks(spark, split_keys):
    cycles = [(0, 1), (1, 0), *pairwise([2, 3, 4, 5, 6, 2])]
    edges = [
        *cycles,
        *((n, 0) for n in range(10, 200)),
        *((9, n) for n in range(2, 60) if n != 9),
    ]
    scores = dict(
        collect_rows(
            graphs.page_rank(make_df(spark, EDGES_SCHEMA, edges)), "vertex", "score"
        )
    )
    assert scores == pytest.approx(compute_expected_page_rank(edges), rel=0.001)


def test_reporting_rings(spark, data_dir):
    pairs = [
        (row["author_name"], row["license_plate"])
        for row in read_table_rows(data_dir, "reports")
    ]
    named_pairs = [
        pair for pair in pairs if pair[0] not in (None, "", "Anonymous", "Anonim")
    ]
    assert collect_multiset(
        authors.reporting_rings(spark, data_dir)
    ) == compute_expected_k_core(named_pairs)


def test_k_core_pruning_cascades_through_band_graph(spark):
    band_edges = [(f"a{n}", f"p{n + step}") for n in range(20) for step in range(3)]
    core_edges = [
        (f"x{author}", f"y{plate}") for author in range(3) for plate in range(3)
    ]
    reports = make_reports_df(
        spark,
        [report(plate, author=name) for name, plate in band_edges + core_edges * 2],
    )
    assert collect_multiset(graphs.reporting_rings(reports)) == compute_expected_k_core(
        core_edges
    )
