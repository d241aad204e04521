-- Trimmed search queries classified as empty, a talk id or a subject name.
WITH q AS (SELECT DISTINCT seq, regexp_replace(query, '^[\t-\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t-\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS query FROM search_queries),
cls AS (SELECT seq, query,
               CASE WHEN query IS NULL OR query = '' THEN 'empty'
                    WHEN regexp_full_match(query, '[0-9]+') THEN 'id' ELSE 'subject' END AS kind FROM q)
SELECT seq, query, kind FROM cls
