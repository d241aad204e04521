-- Seeded starting ratings (seed 0): MD5-derived uniforms, the mean rounded half up
-- on the shortest decimal text of the double, the count floored.
SELECT id,
       round(CAST(CAST(9 * (('0x' || substr(md5('0:avg_rating:' || id), 1, 8))::BIGINT / 4294967296.0::DOUBLE) + 1
                       AS VARCHAR) AS DECIMAL(38, 17)), 1)::DOUBLE AS avg_rating,
       CAST(floor(51 * (('0x' || substr(md5('0:num_votes:' || id), 1, 8))::BIGINT / 4294967296.0::DOUBLE))
            AS BIGINT) AS num_votes
FROM (SELECT DISTINCT id FROM talks)
