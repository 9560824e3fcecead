import pytest

from pedalcast import BoostingSettings
from pedalcast.models.boosting import fit_boosters
from pedalcast.models.explanation import with_contributions
from tests.test_growing import COLUMNS, generate_station_hours


def test_contributions_match_decision_paths_without_inlining_trees_in_plan(
    spark, capsys
):
    df = generate_station_hours(spark, 9000)
    (booster,) = fit_boosters(
        df, [(COLUMNS, BoostingSettings(learning_rate=0.25, max_rounds=2, max_depth=8))]
    )
    nodes = {node[:2]: node for node in booster.nodes.collect()}
    node_values = {}
    for (tree_id, node_id), node in sorted(nodes.items(), reverse=True):
        child_keys = (
            []
            if node.feature is None
            else [(tree_id, 2 * node_id), (tree_id, 2 * node_id + 1)]
        )
        weighted_mean = (
            sum(node_values[key] * nodes[key].node_rows for key in child_keys)
            / node.node_rows
        )
        node_values[tree_id, node_id] = weighted_mean if child_keys else node.leaf_value

    contributions_df = with_contributions(
        booster, df, {name: [name] for name in COLUMNS}
    )
    for row in contributions_df.collect():
        expected = dict.fromkeys(COLUMNS, 0.0)
        for tree_id in 1, 2:
            node = nodes[tree_id, 1]
            while node.feature is not None:
                child = nodes[
                    tree_id, 2 * node.node_id + (row[node.feature] > node.threshold)
                ]
                expected[node.feature] += node_values[child[:2]] - node_values[node[:2]]
                node = child
        assert {name: row[f"{name}_part"] for name in COLUMNS} == pytest.approx(
            expected
        )
        assert row.base_value + sum(expected.values()) == pytest.approx(row.prediction)
    contributions_df.explain()
    assert "zip_with" not in capsys.readouterr().out
