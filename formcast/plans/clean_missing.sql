-- Current rows with tidy text (spaces collapsed, blanks null), NaN as null, and gaps in five columns filled with
-- the season's training-week (1-8) mean; filled counts the values filled in the row.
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
tidy AS (
    SELECT games_id, Season, Game_Week,
        nullif(trim(regexp_replace(Coach, '\s+', ' ', 'g')), '') AS Coach,
        nullif(trim(regexp_replace(Stadium, '\s+', ' ', 'g')), '') AS Stadium,
        nullif(trim(regexp_replace(Game_Day, '\s+', ' ', 'g')), '') AS Game_Day,
        nullif(trim(regexp_replace(Record, '\s+', ' ', 'g')), '') AS Record,
        CASE WHEN isnan(Temperature) THEN NULL ELSE Temperature END AS Temperature,
        CASE WHEN isnan(Humidity) THEN NULL ELSE Humidity END AS Humidity,
        CASE WHEN isnan(Wind) THEN NULL ELSE Wind END AS Wind,
        CASE WHEN isnan(Fourth_Down_Conv_) THEN NULL ELSE Fourth_Down_Conv_ END AS Fourth_Down_Conv_,
        Attendance
    FROM current
),
means AS (
    SELECT Season, avg(Temperature) AS t, avg(Humidity) AS h, avg(Wind) AS w, avg(Fourth_Down_Conv_) AS f,
        avg(Attendance) AS a
    FROM tidy WHERE Game_Week BETWEEN 1 AND 8
    GROUP BY Season
)
SELECT x.games_id, x.Coach, x.Stadium, x.Game_Day, x.Record,
    coalesce(x.Temperature, m.t) AS Temperature,
    coalesce(x.Humidity, m.h) AS Humidity,
    coalesce(x.Wind, m.w) AS Wind,
    coalesce(x.Fourth_Down_Conv_, m.f) AS Fourth_Down_Conv_,
    coalesce(x.Attendance, CAST(floor(m.a + 0.5) AS INTEGER)) AS Attendance,
    (CAST(x.Temperature IS NULL AND m.t IS NOT NULL AS INTEGER) + CAST(x.Humidity IS NULL AND m.h IS NOT NULL AS INTEGER)
        + CAST(x.Wind IS NULL AND m.w IS NOT NULL AS INTEGER)
        + CAST(x.Fourth_Down_Conv_ IS NULL AND m.f IS NOT NULL AS INTEGER)
        + CAST(x.Attendance IS NULL AND m.a IS NOT NULL AS INTEGER))::INTEGER AS filled
FROM tidy x LEFT JOIN means m ON m.Season = x.Season
