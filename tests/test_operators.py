"""Test generic operators against brute-force references, using small- and large-data plans."""

import math
import random
from itertools import combinations, pairwise

import numpy as np
import pytest

from starloom.operators import graphs
from starloom.operators.columns import literal_table, rename_exact, union_with_label
from starloom.operators.gates import GateError, require_columns, require_rows
from starloom.operators.joins import LookupTable, lookup
from starloom.operators.kmeans import fit_k_means
from starloom.operators.numbering import add_row_numbers_by_id, add_row_numbers
from starloom.operators.regression import fit_least_squares, fitted_value
from starloom.operators.similarity import build_one_edit_edges
from starloom.operators.trimming import trim_outliers_iteratively
from starloom.sizing import TASK_ROWS_SETTING
from tests import brute_force
from tests.support import assert_same_rows, collect_rows


@pytest.fixture
def rng():
    return random.Random(3)


def test_row_numbers_are_consecutive(any_spark, rng):
    ids = {
        rng.getrandbits(bits) - 2 ** (bits - 1)
        for bits in (8, 20, 44, 64)
        for _ in range(50)
    }
    df = literal_table(any_spark, zip(ids), "id bigint")
    expected = list(enumerate(sorted(ids), start=11))
    assert_same_rows(add_row_numbers_by_id(df, "id", "number", after=10), expected)
    assert_same_rows(add_row_numbers(df, ["id"], "number", after=10), expected)


def test_row_numbering_splits_skewed_ids_into_small_range_partitions(spark, rng):
    session = spark.newSession()
    session.conf.set(TASK_ROWS_SETTING, "50")
    ids = {
        rng.getrandbits(bits) - 2 ** (bits - 1)
        for bits in (8, 20, 44, 64)
        for _ in range(300)
    }
    df = literal_table(session, zip(ids), "id bigint")
    numbered_df = add_row_numbers_by_id(df, "id", "number", after=10, stretch="stretch")
    actual = sorted(collect_rows(numbered_df.selectExpr("*", "spark_partition_id()")))
    assert [row[:2] for row in actual] == list(enumerate(sorted(ids), start=11))
    *_, range_ids, partition_ids = zip(*actual)
    assert partition_ids == range_ids == tuple(sorted(range_ids))
    assert max(map(partition_ids.count, set(partition_ids))) <= 60


def test_lookup_matches_null_and_hot_keys(any_spark):
    keys = [None] * 30 + [1] * 60 + [2, 3]
    df = literal_table(any_spark, zip(keys), "key bigint")
    names = {None: "unknown", 1: "hot", 2: "rare"}
    table = LookupTable(
        literal_table(any_spark, names.items(), "key int, name string"), ["key"]
    )
    assert_same_rows(table.join(df), [(key, names.get(key)) for key in keys])
    assert collect_rows(table.join(df, "left_anti")) == [(3,)]


def test_lookup_spreads_hot_key_across_partitions_when_too_large_to_broadcast(
    cramped_spark,
):
    df = cramped_spark.range(0, 3000, 1, 30).selectExpr("id", "7L AS key")
    joined_df = lookup(
        df, cramped_spark.range(10).selectExpr("id AS key", "id AS name"), ["key"]
    )
    assert (
        len(set(collect_rows(joined_df.selectExpr("spark_partition_id()", "name")))) > 1
    )


def test_trimming_iterates_until_no_outliers_remain(any_spark, rng):
    groups = {
        None: [round(rng.lognormvariate(4, 0.8)) for _ in range(80)],
        1: [5, 5, 5, 5, 9],
        2: [3],
    }
    rows = [(name, value) for name, group in groups.items() for value in group]
    df = literal_table(any_spark, rows, "name int, value bigint")
    actual = {
        row["name"]: row
        for row in trim_outliers_iteratively(df, "name", "value").collect()
    }
    for name, group in groups.items():
        (inliers, passes), stats = brute_force.trim_outliers(group), actual[name]
        assert (stats.observations, stats.passes, stats.kept) == (
            len(group),
            passes,
            len(inliers),
        )
        assert (stats.lowest, stats.highest, stats.mean) == (
            min(inliers),
            max(inliers),
            np.mean(inliers),
        )
    assert brute_force.trim_outliers(groups[None])[1] > 1


def test_connected_components_handles_long_chains_and_hubs(spark, rng):
    chain = list(pairwise(rng.sample(range(100), 100)))
    edges = (
        chain
        + [(300, spoke) for spoke in range(200, 260)]
        + [(500, 501), (501, 500), (9, 9)]
    )
    roots = brute_force.connected_components(
        {node for edge in edges for node in edge}, edges
    )
    edges += pairwise(range(1000, 4000))
    roots |= dict.fromkeys(range(1000, 4000), 1000)
    actual_df = graphs.connected_components(
        literal_table(spark, edges, "source int, target int")
    )
    assert_same_rows(
        actual_df, [(node, root) for node, root in roots.items() if node != root]
    )


def test_one_edit_edges_yield_same_components_as_all_pairs_comparison(spark, rng):
    texts = sorted(
        {"".join(rng.choices("ab1:🚕", k=rng.randint(0, 6))) for _ in range(250)}
    )
    df = literal_table(spark, enumerate(texts), "id int, text string")
    ids = range(len(texts))
    pairs = [
        (a, b)
        for a, b in combinations(ids, 2)
        if brute_force.is_one_edit_apart(texts[a], texts[b])
    ]
    edges = collect_rows(build_one_edit_edges(df, "id", "text"))
    assert {(target, source) for source, target in edges} <= set(pairs)
    assert brute_force.connected_components(
        ids, edges
    ) == brute_force.connected_components(ids, pairs)


def test_one_edit_edges_match_long_strings_at_any_edit_position(spark, rng):
    text = "".join(rng.choices("abé", k=100_000))
    texts = [text, f"{text[:-1]}x", f"{text[:70_000]}{text[70_001:]}", f"x{text}x"]
    df = literal_table(spark, enumerate(texts), "id int, text string")
    assert set(collect_rows(build_one_edit_edges(df, "id", "text"))) == {(1, 0), (2, 0)}


def test_shortest_paths_break_cost_ties_by_fewest_hops(any_spark, rng):
    costs = {
        tuple(rng.sample(range(14), 2)): float(rng.randint(1, 4)) for _ in range(36)
    }
    edges = [(*edge, cost) for edge, cost in costs.items()]
    edges_df = literal_table(
        any_spark, edges, "source bigint, target bigint, cost double"
    )
    expected = [
        (*pair, *path) for pair, path in brute_force.shortest_paths(costs).items()
    ]
    assert_same_rows(graphs.shortest_paths(edges_df), expected)


def test_page_rank_converges_with_dangling_nodes_and_self_loops(any_spark, rng):
    weights = {
        (rng.randrange(6), rng.randrange(8)): rng.randint(1, 9) for _ in range(45)
    }
    edges = [(*edge, weight) for edge, weight in weights.items()]
    edges_df = literal_table(
        any_spark, edges, "source bigint, target bigint, weight bigint"
    )
    scores_df = graphs.page_rank(edges_df).select("node", "score")
    assert_same_rows(scores_df, brute_force.page_rank(weights).items())


def test_least_squares_handles_constant_and_collinear_features(spark, rng):
    samples = [(rng.gauss(1000, 1), rng.gauss(0, 1)) for _ in range(40)]
    designs = {
        "plain": samples,
        "constant": [(0.1, b) for _, b in samples],
        None: [(b, 3 * b + 1) for _, b in samples],
    }
    targets = [a - 2 * b + rng.gauss(0, 1) for a, b in samples]
    rows = [
        (name, *x, y)
        for name, design in designs.items()
        for x, y in zip(design, targets)
    ]
    df = literal_table(spark, rows, "name string, a double, b double, y double")
    fitted_df = lookup(df, fit_least_squares(df, ["name"], "y", ["a", "b"]), ["name"])
    expected = [
        (name, *pair)
        for name, design in designs.items()
        for pair in zip(targets, brute_force.fitted_values(design, targets))
    ]
    assert_same_rows(fitted_df.select("name", "y", fitted_value(["a", "b"])), expected)


@pytest.mark.parametrize(
    ("distinct", "groups"), [(0, 0), (1, 1), (3, 3), (5, 5), (3000, 5)]
)
def test_k_means_returns_non_empty_clusters_with_exact_centroids(
    spark, rng, distinct, groups
):
    points = [[rng.gauss(9 * (n % 4), 1), rng.gauss(0, 1)] for n in range(distinct)]
    points += points[:1] * 500
    schema = "axes array<int>, values array<double>"
    df = literal_table(spark, [([0, 1], point) for point in points], schema)
    model = fit_k_means(df, 5)
    assignments = collect_rows(df.select("values", model.membership()["group"]))
    assert {cluster for _, cluster in assignments} == set(range(1, groups + 1))
    for cluster, centroid in enumerate(model.means, start=1):
        assert np.allclose(
            centroid, np.mean([p for p, c in assignments if c == cluster], axis=0)
        )


def test_k_means_isolates_rare_outliers_in_large_dataset(spark):
    value_sql = (
        "CASE id WHEN 7 THEN 1e4 WHEN 8 THEN 2e4 WHEN 9 THEN 3e4 ELSE id / 1e5 END"
    )
    df = spark.range(100_000).selectExpr(
        "array(0) AS axes", f"array(double({value_sql})) AS values"
    )
    assert sorted(fit_k_means(df, 4).means[:, 0]) == pytest.approx(
        [0.5, 1e4, 2e4, 3e4], rel=1e-3
    )


def test_rename_is_case_sensitive_and_union_fills_missing_columns(spark):
    df = spark.sql("SELECT 1 AS vendorid, 2 AS Score")
    renamed_df = rename_exact(
        df, {"VendorID": "vendor_id", "Score": "points", "Absent": "x"}
    )
    assert renamed_df.columns == ["vendorid", "points"]
    assert_same_rows(
        union_with_label({1: df, 2: renamed_df}, "part"),
        [(1, 1, 2, None), (2, 1, None, 2)],
    )


def test_input_validation_reports_all_failures(spark):
    require_rows({"full": spark.range(100)})
    with pytest.raises(GateError, match="short has 99 rows.*empty has 0 rows"):
        require_rows({"short": spark.range(99), "empty": spark.range(0)})
    with pytest.raises(GateError, match="ids lacks the columns key, score"):
        require_columns(
            {"ids": spark.range(1)}, {"key": ["ID"], "id": ["x", "id"], "score": ["s"]}
        )
