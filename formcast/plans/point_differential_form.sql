-- Lagged season-to-date weighted mean of PF - PA (weight 0.4 per row back), weights rescaled to 2.5^row.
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
ranked AS (
    SELECT *, PF - PA AS diff,
        row_number() OVER (PARTITION BY FullTeam, Season ORDER BY Game_Week ASC NULLS LAST, games_id) AS r
    FROM current
)
SELECT
    games_id, FullTeam, Season, Game_Week, diff::INTEGER AS Point_Diff,
    sum(pow(2.5, r) * diff) OVER w / sum(pow(2.5, r)) OVER w AS EMA_Point_Diff
FROM ranked
WINDOW w AS (
    PARTITION BY FullTeam, Season ORDER BY Game_Week ASC NULLS LAST, games_id
    ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
)
