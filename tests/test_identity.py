"""Identity components agree with a brute-force union-find."""

import os

from fleetpulse.operators import identity
from fleetpulse.sources.tables import read_table, schema_of


def brute_force(nodes, edges):
    parent = {n: n for n in nodes}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in edges:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    return {n: find(n) for n in nodes}


def check(spark, issues, history):
    out = {r.node: r for r in identity.identity_components(issues, history).collect()}
    nodes, edges = identity.identity_edges(issues, history)
    node_rows = nodes.collect()
    comp = brute_force([r.node for r in node_rows], [(r.src, r.dst) for r in edges.collect()])
    ams = {r.node: r.ams_id for r in node_rows if r.ams_id is not None}
    members = {}
    for n, c in comp.items():
        members.setdefault(c, []).append(n)
    assert set(out) == set(comp)
    for n, c in comp.items():
        ids = [ams[m] for m in members[c] if m in ams]
        assert out[n].component_size == len(members[c])
        assert out[n].component_ams_id == (min(ids) if ids else None)
    return out


def test_components_on_the_smallest_tables(spark, data_root):
    root = os.path.join(data_root, "sf0.001")
    check(spark, read_table(spark, root, "screen_issue_daily"), read_table(spark, root, "asset_history"))


def test_chain_needs_several_rounds(spark):
    # A made-up chain: asset a1 - ams 1 - tag X - ams 2 - asset a2 - ams 3 - tag Y (lower case, padded).
    issues = spark.createDataFrame(
        [(None, "a1", 1, None, None, None, None, None), (None, "a2", 2, None, None, None, None, None),
         (None, "a2", 3, None, None, None, None, None), (None, "a9", None, None, None, None, None, None)],
        schema_of("screen_issue_daily"),
    )
    history = spark.createDataFrame(
        [(None, 1, None, "X", None, "Installed"), (None, 2, None, " x ", None, "Installed"),
         (None, 3, None, "y", None, "Installed")],
        schema_of("asset_history"),
    )
    out = check(spark, issues, history)
    assert out["asset:a1"].component_ams_id == 1 and out["asset:a1"].component_size == 7
    assert out["tag:Y"].component_ams_id == 1
    assert out["asset:a9"].component_ams_id is None and out["asset:a9"].component_size == 1
