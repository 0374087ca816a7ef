-- Current games: per (FullTeam, Season, Game_Week), null weeks equal, the latest scrape; ties to larger games_id.
SELECT
    games_id, FullTeam, Season, Game_Week, scraped_at, PF, PA, Attendance,
    CASE WHEN isnan(Duration) THEN NULL ELSE Duration END AS Duration,
    Coach, versions
FROM (
    SELECT *,
        row_number() OVER (PARTITION BY FullTeam, Season, Game_Week ORDER BY scraped_at DESC, games_id DESC) AS rn,
        count(*) OVER (PARTITION BY FullTeam, Season, Game_Week) AS versions
    FROM games
)
WHERE rn = 1
