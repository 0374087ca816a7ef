-- Pre-game form: lagged exponentially weighted season-to-date means (weight 0.4 per earlier row) of twelve
-- statistics per team and season, the previous game's record and cover, the weekday code and game context.
-- The mean over earlier rows i of row t weights x(i) by 0.4^(t-i); multiplying through by 2.5^t leaves
-- weights 2.5^i, which stay small over a season's rows.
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
parsed AS (
    SELECT *,
        regexp_extract(CASE WHEN group_rows = 1 THEN Record ELSE prev_record END,
            '^\s*([+-]?[0-9]+)\s*/\s*([+-]?[0-9]+)\s*$', ['w', 'g']) AS parts
    FROM means
)
SELECT
    games_id, FullTeam, Season, EMA_Duration, EMA_PF, EMA_PA, EMA_First_Downs, EMA_Total_Yards, EMA_Turnovers, EMA_Third_Down_Conv_, EMA_Fourth_Down_Conv_, EMA_Time_of_Possession, EMA_Penalties, EMA_Penalty_Yards, EMA_Spread,
    Opp, Coach, Stadium, Surface, Roof, Game_Week,
    CASE Game_Day WHEN 'Sun' THEN 0 WHEN 'Mon' THEN 1 WHEN 'Tue' THEN 2 WHEN 'Wed' THEN 3
        WHEN 'Thu' THEN 4 WHEN 'Fri' THEN 5 WHEN 'Sat' THEN 6 END AS Game_Day,
    Link, Attendance, Spread, Over_Under, Temperature, Humidity, Wind, Rest, HA, Result,
    CASE WHEN group_rows = 1 THEN Beat_Spread ELSE prev_cover END AS Beat_Spread,
    CASE
        WHEN try_cast(parts.w AS INTEGER) IS NULL OR try_cast(parts.g AS INTEGER) IS NULL THEN -1.0
        WHEN try_cast(parts.g AS INTEGER) <= 0 THEN 0.0
        ELSE try_cast(parts.w AS INTEGER)::DOUBLE / try_cast(parts.g AS INTEGER)::DOUBLE * 100.0
    END AS Record
FROM parsed
WHERE EMA_Duration IS NOT NULL AND EMA_PF IS NOT NULL AND EMA_PA IS NOT NULL AND EMA_First_Downs IS NOT NULL AND EMA_Total_Yards IS NOT NULL AND EMA_Turnovers IS NOT NULL AND EMA_Third_Down_Conv_ IS NOT NULL AND EMA_Fourth_Down_Conv_ IS NOT NULL AND EMA_Time_of_Possession IS NOT NULL AND EMA_Penalties IS NOT NULL AND EMA_Penalty_Yards IS NOT NULL AND EMA_Spread IS NOT NULL
