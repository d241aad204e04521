-- Connected components of the undirected related-link graph, labelled by their least id.
WITH RECURSIVE e AS (SELECT r.id AS a, t.id AS b FROM related r JOIN talks t ON r.slug = t.slug
                     WHERE r.id IN (SELECT id FROM talks) AND r.id <> t.id),
u AS (SELECT a, b FROM e UNION SELECT b, a FROM e),
reach(node, lab) AS (SELECT id, id FROM talks UNION SELECT u.b, reach.lab FROM reach JOIN u ON u.a = reach.node),
lbl AS (SELECT node AS id, min(lab) AS cluster_id FROM reach GROUP BY node)
SELECT id, cluster_id, count(*) OVER (PARTITION BY cluster_id) AS cluster_size FROM lbl
