-- Per season and candidate, on training weeks 1-8: one-way ANOVA F of the candidate against Result and its rank
-- (highest F first, undefined last, ties to the later candidate).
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
clean AS (
    SELECT * REPLACE (
            CASE WHEN isnan(Duration) THEN NULL ELSE Duration END AS Duration,
            CASE WHEN isnan(Third_Down_Conv_) THEN NULL ELSE Third_Down_Conv_ END AS Third_Down_Conv_,
            CASE WHEN isnan(Fourth_Down_Conv_) THEN NULL ELSE Fourth_Down_Conv_ END AS Fourth_Down_Conv_,
            CASE WHEN isnan(Time_of_Possession) THEN NULL ELSE Time_of_Possession END AS Time_of_Possession,
            CASE WHEN isnan(Spread) THEN NULL ELSE Spread END AS Spread,
            CASE WHEN isnan(Over_Under) THEN NULL ELSE Over_Under END AS Over_Under,
            CASE WHEN isnan(Temperature) THEN NULL ELSE Temperature END AS Temperature,
            CASE WHEN isnan(Humidity) THEN NULL ELSE Humidity END AS Humidity,
            CASE WHEN isnan(Wind) THEN NULL ELSE Wind END AS Wind
        ),
        row_number() OVER (PARTITION BY FullTeam, Season ORDER BY Game_Week ASC NULLS LAST, games_id) AS rn,
        count(*) OVER (PARTITION BY FullTeam, Season) AS group_rows,
        lag(Record) OVER (PARTITION BY FullTeam, Season ORDER BY Game_Date, games_id) AS prev_record,
        lag(Beat_Spread) OVER (PARTITION BY FullTeam, Season ORDER BY Game_Date, games_id) AS prev_cover
    FROM current
),
means AS (
    SELECT *,
        sum(pow(2.5, rn) * Duration) OVER w / sum(CASE WHEN Duration IS NOT NULL THEN pow(2.5, rn) END) OVER w AS EMA_Duration,
        sum(pow(2.5, rn) * PF) OVER w / sum(CASE WHEN PF IS NOT NULL THEN pow(2.5, rn) END) OVER w AS EMA_PF,
        sum(pow(2.5, rn) * PA) OVER w / sum(CASE WHEN PA IS NOT NULL THEN pow(2.5, rn) END) OVER w AS EMA_PA,
        sum(pow(2.5, rn) * First_Downs) OVER w / sum(CASE WHEN First_Downs IS NOT NULL THEN pow(2.5, rn) END) OVER w AS EMA_First_Downs,
        sum(pow(2.5, rn) * Total_Yards) OVER w / sum(CASE WHEN Total_Yards IS NOT NULL THEN pow(2.5, rn) END) OVER w AS EMA_Total_Yards,
        sum(pow(2.5, rn) * Turnovers) OVER w / sum(CASE WHEN Turnovers IS NOT NULL THEN pow(2.5, rn) END) OVER w AS EMA_Turnovers,
        sum(pow(2.5, rn) * Third_Down_Conv_) OVER w / sum(CASE WHEN Third_Down_Conv_ IS NOT NULL THEN pow(2.5, rn) END) OVER w AS EMA_Third_Down_Conv_,
        sum(pow(2.5, rn) * Fourth_Down_Conv_) OVER w / sum(CASE WHEN Fourth_Down_Conv_ IS NOT NULL THEN pow(2.5, rn) END) OVER w AS EMA_Fourth_Down_Conv_,
        sum(pow(2.5, rn) * Time_of_Possession) OVER w / sum(CASE WHEN Time_of_Possession IS NOT NULL THEN pow(2.5, rn) END) OVER w AS EMA_Time_of_Possession,
        sum(pow(2.5, rn) * Penalties) OVER w / sum(CASE WHEN Penalties IS NOT NULL THEN pow(2.5, rn) END) OVER w AS EMA_Penalties,
        sum(pow(2.5, rn) * Penalty_Yards) OVER w / sum(CASE WHEN Penalty_Yards IS NOT NULL THEN pow(2.5, rn) END) OVER w AS EMA_Penalty_Yards,
        sum(pow(2.5, rn) * Spread) OVER w / sum(CASE WHEN Spread IS NOT NULL THEN pow(2.5, rn) END) OVER w AS EMA_Spread
    FROM clean
    WINDOW w AS (
        PARTITION BY FullTeam, Season ORDER BY Game_Week ASC NULLS LAST, games_id
        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
    )
),
train AS (
    SELECT * FROM means
    WHERE Game_Week BETWEEN 1 AND 8 AND EMA_Duration IS NOT NULL AND EMA_PF IS NOT NULL AND EMA_PA IS NOT NULL AND EMA_First_Downs IS NOT NULL AND EMA_Total_Yards IS NOT NULL AND EMA_Turnovers IS NOT NULL AND EMA_Third_Down_Conv_ IS NOT NULL AND EMA_Fourth_Down_Conv_ IS NOT NULL AND EMA_Time_of_Possession IS NOT NULL AND EMA_Penalties IS NOT NULL AND EMA_Penalty_Yards IS NOT NULL AND EMA_Spread IS NOT NULL
),
long AS (
    SELECT Season, 'EMA_Duration' AS feature, 0 AS position, EMA_Duration::DOUBLE AS x, Result FROM train
    UNION ALL SELECT Season, 'EMA_PF' AS feature, 1 AS position, EMA_PF::DOUBLE AS x, Result FROM train
    UNION ALL SELECT Season, 'EMA_PA' AS feature, 2 AS position, EMA_PA::DOUBLE AS x, Result FROM train
    UNION ALL SELECT Season, 'EMA_Total_Yards' AS feature, 3 AS position, EMA_Total_Yards::DOUBLE AS x, Result FROM train
    UNION ALL SELECT Season, 'EMA_Turnovers' AS feature, 4 AS position, EMA_Turnovers::DOUBLE AS x, Result FROM train
    UNION ALL SELECT Season, 'EMA_Third_Down_Conv_' AS feature, 5 AS position, EMA_Third_Down_Conv_::DOUBLE AS x, Result FROM train
    UNION ALL SELECT Season, 'EMA_Fourth_Down_Conv_' AS feature, 6 AS position, EMA_Fourth_Down_Conv_::DOUBLE AS x, Result FROM train
    UNION ALL SELECT Season, 'EMA_Time_of_Possession' AS feature, 7 AS position, EMA_Time_of_Possession::DOUBLE AS x, Result FROM train
    UNION ALL SELECT Season, 'EMA_Penalty_Yards' AS feature, 8 AS position, EMA_Penalty_Yards::DOUBLE AS x, Result FROM train
    UNION ALL SELECT Season, 'Rest' AS feature, 9 AS position, Rest::DOUBLE AS x, Result FROM train
    UNION ALL SELECT Season, 'EMA_Spread' AS feature, 10 AS position, EMA_Spread::DOUBLE AS x, Result FROM train
    UNION ALL SELECT Season, 'Spread' AS feature, 11 AS position, Spread::DOUBLE AS x, Result FROM train
),
by_class AS (
    SELECT Season, feature, position, Result, count(x) AS n, avg(x) AS mean, var_pop(x) AS var
    FROM long
    WHERE Result IS NOT NULL AND x IS NOT NULL
    GROUP BY Season, feature, position, Result
),
per_feature AS (
    SELECT Season, feature, position, sum(n) AS n, count(*) AS classes,
        sum(n * var) AS ssw,
        sum(n * mean) / sum(n) AS grand
    FROM by_class
    GROUP BY Season, feature, position
),
scored AS (
    SELECT p.Season, p.feature, p.position, p.n,
        CASE
            WHEN p.classes < 2 OR p.n <= p.classes THEN NULL
            WHEN sum(c.n * (c.mean - p.grand) * (c.mean - p.grand)) = 0 AND p.ssw = 0 THEN NULL
            WHEN p.ssw = 0 THEN 'Infinity'::DOUBLE
            ELSE (sum(c.n * (c.mean - p.grand) * (c.mean - p.grand)) / (p.classes - 1)) / (p.ssw / (p.n - p.classes))
        END AS f_score
    FROM per_feature p JOIN by_class c ON c.Season = p.Season AND c.position = p.position
    GROUP BY p.Season, p.feature, p.position, p.n, p.classes, p.ssw, p.grand
)
SELECT Season, feature, n, f_score,
    row_number() OVER (PARTITION BY Season ORDER BY f_score DESC NULLS LAST, position DESC)::INTEGER AS rank
FROM scored
