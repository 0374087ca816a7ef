-- Totals per league and season over current games joined to the team register on Tm.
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
    t.league, c.Season,
    count(*) AS team_rows,
    count(DISTINCT c.Tm) AS teams,
    sum(c.PF)::BIGINT AS points,
    avg(c.PF) AS mean_pf,
    avg(c.Result) FILTER (WHERE c.HA = 1) AS home_win_rate,
    count(*) FILTER (WHERE c.PF = c.PA) AS ties
FROM current c JOIN teams t ON c.Tm = t.Tm
GROUP BY t.league, c.Season
ORDER BY t.league, c.Season
