-- Latest line for each current game row known (posted and received) before midnight of game day, on its team's side.
WITH current AS (
    SELECT * EXCLUDE (rn)
    FROM (
        SELECT *, row_number() OVER (
            PARTITION BY FullTeam, Season, Game_Week ORDER BY scraped_at DESC, games_id DESC
        ) AS rn
        FROM games
    )
    WHERE rn = 1
),
lines AS (
    SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY move_id) AS copy FROM line_moves) WHERE copy = 1
),
candidates AS (
    SELECT
        c.games_id,
        CASE WHEN l.Tm = c.Tm THEN l.spread ELSE -l.spread END AS value,
        l.book, l.posted_at,
        row_number() OVER (PARTITION BY c.games_id ORDER BY l.posted_at DESC, l.move_id DESC) AS pick
    FROM current c
    JOIN lines l ON l.Link = c.Link
    WHERE l.posted_at < CAST(c.Game_Date AS TIMESTAMP) AND l.received_at < CAST(c.Game_Date AS TIMESTAMP)
)
SELECT
    c.games_id, c.Link, c.Tm,
    CASE WHEN isnan(c.Spread) THEN NULL ELSE c.Spread END AS Spread,
    m.value AS market_spread, m.book AS market_book, m.posted_at AS market_posted_at,
    CASE WHEN isnan(c.Spread) THEN NULL ELSE c.Spread END - m.value AS gap
FROM current c
LEFT JOIN (SELECT * FROM candidates WHERE pick = 1) m ON c.games_id = m.games_id
