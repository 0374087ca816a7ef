-- Career record of each coach person over the current games matched to the tenure in force that day.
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
matched AS (
    SELECT c.games_id, c.Tm, c.PF, c.PA, t.coach_id,
        row_number() OVER (PARTITION BY c.games_id ORDER BY t.start_date DESC, t.tenure_id DESC) AS pick
    FROM current c
    JOIN coach_tenures t
        ON c.Tm = t.Tm AND t.start_date <= c.Game_Date AND (t.end_date IS NULL OR c.Game_Date <= t.end_date)
),
names AS (SELECT coach_id, arg_max(Coach, (start_date, tenure_id)) AS Coach FROM coach_tenures GROUP BY coach_id),
record AS (
    SELECT coach_id, count(DISTINCT Tm) AS teams, count(*) AS games,
        count(*) FILTER (WHERE PF > PA) AS wins,
        count(*) FILTER (WHERE PF < PA) AS losses,
        count(*) FILTER (WHERE PF = PA) AS ties
    FROM matched WHERE pick = 1
    GROUP BY coach_id
)
SELECT r.coach_id, n.Coach, r.teams, r.games, r.wins, r.losses, r.ties, (r.wins + r.ties / 2.0) / r.games AS win_pct
FROM record r LEFT JOIN names n ON r.coach_id = n.coach_id
