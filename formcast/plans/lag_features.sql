-- Previous row's values per team season in week order; a one-row group keeps its own; rows with all six present.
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
shifted AS (
    SELECT games_id,
        CASE WHEN count(*) OVER g = 1 THEN PF ELSE lag(PF) OVER w END AS Shifted_PF,
        CASE WHEN count(*) OVER g = 1 THEN PA ELSE lag(PA) OVER w END AS Shifted_PA,
        CASE WHEN count(*) OVER g = 1 THEN Total_Yards ELSE lag(Total_Yards) OVER w END AS Shifted_Total_Yards,
        CASE WHEN count(*) OVER g = 1 THEN Turnovers ELSE lag(Turnovers) OVER w END AS Shifted_Turnovers,
        CASE WHEN count(*) OVER g = 1 THEN Spread ELSE lag(Spread) OVER w END AS Shifted_Spread,
        CASE WHEN count(*) OVER g = 1 THEN Record ELSE lag(Record) OVER w END AS Shifted_Record
    FROM current
    WINDOW g AS (PARTITION BY FullTeam, Season),
        w AS (PARTITION BY FullTeam, Season ORDER BY Game_Week ASC NULLS LAST, games_id)
)
SELECT * FROM shifted
WHERE Shifted_PF IS NOT NULL AND Shifted_PA IS NOT NULL AND Shifted_Total_Yards IS NOT NULL
    AND Shifted_Turnovers IS NOT NULL AND Shifted_Spread IS NOT NULL AND Shifted_Record IS NOT NULL
