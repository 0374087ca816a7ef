-- Division standings: current games joined to the team register on Tm, ranked within each division and season.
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
per_team AS (
    SELECT
        t.league, t.division, c.Season, c.Tm,
        any_value(t.FullTeam) AS FullTeam,
        count(*) AS games,
        count(*) FILTER (WHERE c.PF > c.PA) AS wins,
        count(*) FILTER (WHERE c.PF < c.PA) AS losses,
        count(*) FILTER (WHERE c.PF = c.PA) AS ties,
        sum(c.PF - c.PA)::BIGINT AS point_diff,
        sum(c.PF) AS points_for
    FROM current c JOIN teams t ON c.Tm = t.Tm
    GROUP BY t.league, t.division, c.Season, c.Tm
)
SELECT
    league, division, Season, Tm, FullTeam, wins, losses, ties,
    (wins + ties / 2.0) / games AS win_pct,
    point_diff,
    row_number() OVER (
        PARTITION BY league, division, Season
        ORDER BY (wins + ties / 2.0) / games DESC, point_diff DESC, points_for DESC, Tm ASC
    )::INTEGER AS division_rank
FROM per_team
