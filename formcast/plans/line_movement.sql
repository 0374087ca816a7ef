-- Opening and closing pre-kick-off line per game and bookmaker, on the side of the game's alphabetically first team.
WITH lines AS (
    SELECT * EXCLUDE (copy)
    FROM (SELECT *, row_number() OVER (PARTITION BY move_id) AS copy FROM line_moves)
    WHERE copy = 1
),
early AS (
    SELECT * FROM lines
    WHERE posted_at < try_strptime(regexp_extract(Link, '/games/([0-9]{8})', 1) || '13', '%Y%m%d%H')
),
sided AS (
    SELECT *, min(Tm) OVER (PARTITION BY Link) AS side_tm FROM early
),
valued AS (
    SELECT *, CASE WHEN Tm = side_tm THEN spread ELSE -spread END AS value FROM sided
)
SELECT Link, book, any_value(side_tm) AS side_tm,
    arg_min(value, (posted_at, -move_id)) AS opening_spread,
    arg_max(value, (posted_at, move_id)) AS closing_spread,
    arg_max(value, (posted_at, move_id)) - arg_min(value, (posted_at, -move_id)) AS movement,
    count(*) AS postings
FROM valued
GROUP BY Link, book
