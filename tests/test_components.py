from fleetpulse.operators.components import connected_components


def test_long_chain_and_separate_pair(spark):
    edges = [(i, i + 1) for i in range(300)] + [(1000, 999), (999, 999), (None, 5)]
    found = {r.node: r.component for r in connected_components(spark.createDataFrame(edges, "src long, dst long")).collect()}
    assert found == {**dict.fromkeys(range(301), 0), 999: 999, 1000: 999}


def test_no_edges(spark):
    assert connected_components(spark.createDataFrame([], "src long, dst long")).count() == 0
