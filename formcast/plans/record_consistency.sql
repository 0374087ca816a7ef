-- Current rows whose stated 'wins/games' record differs from the one recomputed in date order, or is unparseable.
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
running AS (
    SELECT
        games_id, Record,
        sum(CASE WHEN PF > PA THEN 1 ELSE 0 END) OVER w AS wins,
        row_number() OVER w AS games,
        regexp_extract(Record, '^\s*([+-]?[0-9]+)\s*/\s*([+-]?[0-9]+)\s*$', ['w', 'g']) AS parts
    FROM current
    WINDOW w AS (PARTITION BY FullTeam, Season ORDER BY Game_Date, games_id ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
),
stated AS (
    SELECT games_id, Record, wins, games,
        CAST(wins AS VARCHAR) || '/' || CAST(games AS VARCHAR) AS expected,
        try_cast(parts.w AS INTEGER) AS stated_wins,
        try_cast(parts.g AS INTEGER) AS stated_games
    FROM running
)
SELECT games_id, Record, expected, stated_wins, stated_games
FROM stated
WHERE stated_wins IS NULL OR stated_games IS NULL OR stated_wins <> wins OR stated_games <> games
