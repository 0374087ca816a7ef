-- Against-the-spread record per team and season: m = PF - PA + Spread.
WITH current AS (
    SELECT * EXCLUDE (rn)
    FROM (
        SELECT *, row_number() OVER (
            PARTITION BY FullTeam, Season, Game_Week ORDER BY scraped_at DESC, games_id DESC
        ) AS rn
        FROM games
    )
    WHERE rn = 1
)
SELECT
    FullTeam, Season,
    count(*) FILTER (WHERE PF - PA + Spread > 0) AS covers,
    count(*) FILTER (WHERE PF - PA + Spread < 0) AS fails,
    count(*) FILTER (WHERE PF - PA + Spread = 0) AS pushes,
    count(*) FILTER (WHERE PF - PA + Spread > 0)
        / nullif(count(*) FILTER (WHERE PF - PA + Spread > 0) + count(*) FILTER (WHERE PF - PA + Spread < 0), 0)::DOUBLE
        AS cover_rate,
    count(*) FILTER (WHERE Spread < 0) AS favourite_games,
    count(*) FILTER (WHERE Spread < 0 AND PF - PA + Spread > 0) AS favourite_covers
FROM current
GROUP BY FullTeam, Season
