-- Plain means over the up to four previous rows of each team season (week order) and the window's row count.
WITH current AS (
    SELECT * EXCLUDE (rn)
    FROM (
        SELECT *, row_number() OVER (
            PARTITION BY FullTeam, Season, Game_Week ORDER BY scraped_at DESC, games_id DESC
        ) AS rn
        FROM games
    )
    WHERE rn = 1
)
SELECT
    games_id, FullTeam, Season, Game_Week,
    (count(*) OVER w)::INTEGER AS games_in_window,
    avg(PF) OVER w AS avg4_PF,
    avg(PA) OVER w AS avg4_PA,
    avg(Total_Yards) OVER w AS avg4_Total_Yards,
    avg(Turnovers) OVER w AS avg4_Turnovers
FROM current
WINDOW w AS (PARTITION BY FullTeam, Season ORDER BY Game_Week ASC NULLS LAST, games_id ROWS BETWEEN 4 PRECEDING AND 1 PRECEDING)
