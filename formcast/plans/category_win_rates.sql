-- Training-week (1-8) win rate per season, categorical column and exact value, over model-table rows.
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
train AS (SELECT * FROM model_rows WHERE Game_Week BETWEEN 1 AND 8 AND Result IS NOT NULL),
long AS (
    SELECT Season, 'FullTeam' AS column_name, FullTeam AS value, Result FROM train
    UNION ALL SELECT Season, 'Opp', Opp, Result FROM train
    UNION ALL SELECT Season, 'Coach', Coach, Result FROM train
    UNION ALL SELECT Season, 'Stadium', Stadium, Result FROM train
    UNION ALL SELECT Season, 'Surface', Surface, Result FROM train
    UNION ALL SELECT Season, 'Roof', Roof, Result FROM train
)
SELECT Season, column_name, value, count(*) AS rows, avg(Result) AS win_rate
FROM long
WHERE value IS NOT NULL
GROUP BY Season, column_name, value
