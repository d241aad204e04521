-- Distinct (talk, related talk) pairs with the number of links and the candidate's title.
WITH pairs AS (SELECT r.id AS source_id, t.id AS id, count(*) AS links
               FROM related r JOIN talks t ON r.slug = t.slug WHERE r.id IN (SELECT id FROM talks) GROUP BY ALL)
SELECT p.source_id, p.id, p.links, t.title AS candidate_title FROM pairs p JOIN talks t ON t.id = p.id
