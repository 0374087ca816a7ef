-- One training-week win-rate lookup per season by team, applied to both the team and the opponent column.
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
counted AS (
    SELECT *,
        least(
            count(Duration) OVER w, count(PF) OVER w, count(PA) OVER w, count(First_Downs) OVER w,
            count(Total_Yards) OVER w, count(Turnovers) OVER w, count(Third_Down_Conv_) OVER w,
            count(Fourth_Down_Conv_) OVER w, count(Time_of_Possession) OVER w, count(Penalties) OVER w,
            count(Penalty_Yards) OVER w, count(Spread) OVER w
        ) AS fewest_earlier
    FROM (
        SELECT * REPLACE (
            CASE WHEN isnan(Duration) THEN NULL ELSE Duration END AS Duration,
            CASE WHEN isnan(Third_Down_Conv_) THEN NULL ELSE Third_Down_Conv_ END AS Third_Down_Conv_,
            CASE WHEN isnan(Fourth_Down_Conv_) THEN NULL ELSE Fourth_Down_Conv_ END AS Fourth_Down_Conv_,
            CASE WHEN isnan(Time_of_Possession) THEN NULL ELSE Time_of_Possession END AS Time_of_Possession,
            CASE WHEN isnan(Spread) THEN NULL ELSE Spread END AS Spread
        )
        FROM current
    )
    WINDOW w AS (
        PARTITION BY FullTeam, Season ORDER BY Game_Week ASC NULLS LAST, games_id
        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
    )
),
model_rows AS (SELECT * FROM counted WHERE fewest_earlier > 0),
folded AS (
    SELECT *, CASE WHEN Game_Week <= 8 THEN 'train' WHEN Game_Week > 8 THEN 'validation' END AS role FROM model_rows
),
lookup AS (
    SELECT Season, FullTeam AS v, avg(Result) AS rate FROM folded
    WHERE role = 'train' AND FullTeam IS NOT NULL AND Result IS NOT NULL GROUP BY ALL
)
SELECT f.games_id, f.Season, f.role, a.rate AS enc_FullTeam, b.rate AS enc_Opp
FROM folded f
LEFT JOIN lookup a ON a.Season = f.Season AND a.v = f.FullTeam
LEFT JOIN lookup b ON b.Season = f.Season AND b.v = f.Opp
WHERE f.role IS NOT NULL
