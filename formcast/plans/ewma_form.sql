-- Season-to-date weighted means (weight 0.4 per row back) including the current row; weights rescaled to 2.5^row.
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
    SELECT *,
        CASE WHEN isnan(Third_Down_Conv_) THEN NULL ELSE Third_Down_Conv_ END AS third,
        CASE WHEN isnan(Fourth_Down_Conv_) THEN NULL ELSE Fourth_Down_Conv_ END AS fourth,
        row_number() OVER (PARTITION BY FullTeam, Season ORDER BY Game_Week ASC NULLS LAST, games_id) AS r
    FROM current
)
SELECT
    games_id, FullTeam, Season, Game_Week,
    sum(pow(2.5, r) * PF) OVER w / sum(CASE WHEN PF IS NOT NULL THEN pow(2.5, r) END) OVER w AS ewm_PF,
    sum(pow(2.5, r) * PA) OVER w / sum(CASE WHEN PA IS NOT NULL THEN pow(2.5, r) END) OVER w AS ewm_PA,
    sum(pow(2.5, r) * third) OVER w / sum(CASE WHEN third IS NOT NULL THEN pow(2.5, r) END) OVER w
        AS ewm_Third_Down_Conv_,
    sum(pow(2.5, r) * fourth) OVER w / sum(CASE WHEN fourth IS NOT NULL THEN pow(2.5, r) END) OVER w
        AS ewm_Fourth_Down_Conv_
FROM ranked
WINDOW w AS (
    PARTITION BY FullTeam, Season ORDER BY Game_Week ASC NULLS LAST, games_id
    ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW
)
