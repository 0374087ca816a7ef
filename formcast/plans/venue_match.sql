-- Each raw stadium spelling in games with the register venue of the same name key, its row count and exactness.
-- A key shared by several register venues resolves to the smallest venue_id.
WITH raw AS (SELECT Stadium AS raw_stadium, count(*) AS rows FROM games GROUP BY Stadium),
keyed AS (SELECT *, lower(trim(regexp_replace(raw_stadium, '\s+', ' ', 'g'))) AS k FROM raw),
venue_keys AS (
    SELECT lower(trim(regexp_replace(Stadium, '\s+', ' ', 'g'))) AS k, min(venue_id) AS venue_id,
        arg_min(Stadium, venue_id) AS Stadium
    FROM venues
    GROUP BY k
)
SELECT r.raw_stadium, v.venue_id, r.rows, coalesce(r.raw_stadium = v.Stadium, false) AS exact
FROM keyed r
LEFT JOIN venue_keys v ON r.k = v.k AND r.k <> ''
