-- Training-week win rate of each row's Coach, Stadium, Surface, Roof and Opp in its season, for rows in a fold role.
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
train AS (SELECT * FROM folded WHERE role = 'train'),
coach AS (SELECT Season, Coach AS v, avg(Result) AS rate FROM train WHERE Coach IS NOT NULL GROUP BY ALL),
stadium AS (SELECT Season, Stadium AS v, avg(Result) AS rate FROM train WHERE Stadium IS NOT NULL GROUP BY ALL),
surface AS (SELECT Season, Surface AS v, avg(Result) AS rate FROM train WHERE Surface IS NOT NULL GROUP BY ALL),
roof AS (SELECT Season, Roof AS v, avg(Result) AS rate FROM train WHERE Roof IS NOT NULL GROUP BY ALL),
opp AS (SELECT Season, Opp AS v, avg(Result) AS rate FROM train WHERE Opp IS NOT NULL GROUP BY ALL)
SELECT f.games_id, f.Season, f.role,
    c.rate AS enc_Coach, s.rate AS enc_Stadium, u.rate AS enc_Surface, r.rate AS enc_Roof, o.rate AS enc_Opp
FROM folded f
LEFT JOIN coach c ON c.Season = f.Season AND c.v = f.Coach
LEFT JOIN stadium s ON s.Season = f.Season AND s.v = f.Stadium
LEFT JOIN surface u ON u.Season = f.Season AND u.v = f.Surface
LEFT JOIN roof r ON r.Season = f.Season AND r.v = f.Roof
LEFT JOIN opp o ON o.Season = f.Season AND o.v = f.Opp
WHERE f.role IS NOT NULL
