-- Scoring, turnovers and wind per season, roof type and temperature band over current games.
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
banded AS (
    SELECT *,
        coalesce(lower(trim(Roof)), 'unknown') AS roof_key,
        CASE
            WHEN Temperature IS NULL OR isnan(Temperature) THEN 'indoor_or_unknown'
            WHEN Temperature < 40 THEN 'cold'
            WHEN Temperature < 70 THEN 'mild'
            ELSE 'hot'
        END AS band,
        CASE WHEN isnan(Wind) THEN NULL ELSE Wind END AS wind_value
    FROM current
)
SELECT Season, roof_key, band, count(*) AS rows, avg(PF + PA) AS avg_points, avg(Turnovers) AS avg_turnovers,
    avg(wind_value) AS avg_wind
FROM banded
GROUP BY Season, roof_key, band
