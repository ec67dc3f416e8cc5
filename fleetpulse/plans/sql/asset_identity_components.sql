WITH RECURSIVE
feed AS (SELECT DISTINCT asset_id, ams_id FROM screen_issue_daily WHERE asset_id IS NOT NULL),
inv AS (SELECT DISTINCT ams_id, asset_tag FROM asset_history),
nodes AS (
    SELECT 'asset:' || asset_id AS node, 'asset' AS kind, CAST(NULL AS BIGINT) AS ams_id FROM feed
    UNION
    SELECT 'ams:' || CAST(ams_id AS VARCHAR), 'ams', ams_id FROM feed WHERE ams_id IS NOT NULL
    UNION
    SELECT 'ams:' || CAST(ams_id AS VARCHAR), 'ams', ams_id FROM inv WHERE ams_id IS NOT NULL
    UNION
    SELECT 'tag:' || upper(trim(asset_tag)), 'tag', CAST(NULL AS BIGINT) FROM inv WHERE asset_tag IS NOT NULL
),
links AS (
    SELECT 'asset:' || asset_id AS a, 'ams:' || CAST(ams_id AS VARCHAR) AS b FROM feed WHERE ams_id IS NOT NULL
    UNION
    SELECT 'ams:' || CAST(ams_id AS VARCHAR), 'tag:' || upper(trim(asset_tag)) FROM inv
    WHERE ams_id IS NOT NULL AND asset_tag IS NOT NULL
),
edges AS (SELECT a AS src, b AS dst FROM links UNION SELECT b, a FROM links),
reach(node, other) AS (
    SELECT node, node FROM nodes
    UNION
    SELECT r.node, e.dst FROM reach r JOIN edges e ON e.src = r.other
),
labels AS (SELECT node, min(other) AS label FROM reach GROUP BY node),
labelled AS (SELECT n.node, n.kind, n.ams_id, l.label FROM nodes n JOIN labels l ON l.node = n.node),
per_component AS (
    SELECT label, min(ams_id) AS component_ams_id, count(*) AS component_size FROM labelled GROUP BY label
)
SELECT l.node, l.kind, p.component_ams_id, p.component_size
FROM labelled l JOIN per_component p ON p.label = l.label
