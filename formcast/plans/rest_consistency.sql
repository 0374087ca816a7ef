-- Current rows whose stated rest differs from the days since the team's previous game of the season.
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
gaps AS (
    SELECT
        games_id, FullTeam, Season, Game_Date, Rest,
        (Game_Date - lag(Game_Date) OVER (PARTITION BY FullTeam, Season ORDER BY Game_Date, games_id))::INTEGER
            AS expected_rest
    FROM current
)
SELECT * FROM gaps WHERE Rest IS DISTINCT FROM expected_rest
