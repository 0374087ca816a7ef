-- The coach tenure in force on each current game's date (latest start, then larger id) and whether names agree.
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
    SELECT
        c.games_id, t.tenure_id, t.coach_id, t.Coach AS tenure_coach,
        count(*) OVER (PARTITION BY c.games_id) AS n_matched,
        row_number() OVER (PARTITION BY c.games_id ORDER BY t.start_date DESC, t.tenure_id DESC) AS pick
    FROM current c
    JOIN coach_tenures t
        ON c.Tm = t.Tm AND t.start_date <= c.Game_Date AND (t.end_date IS NULL OR c.Game_Date <= t.end_date)
)
SELECT
    c.games_id, c.Tm, c.Game_Date, c.Coach, m.tenure_id, m.coach_id, m.tenure_coach,
    CASE
        WHEN c.Coach IS NULL OR m.tenure_coach IS NULL THEN NULL
        ELSE lower(trim(regexp_replace(c.Coach, '\s+', ' ', 'g')))
            = lower(trim(regexp_replace(m.tenure_coach, '\s+', ' ', 'g')))
    END AS matches,
    coalesce(m.n_matched > 1, false) AS overlapping
FROM current c
LEFT JOIN (SELECT * FROM matched WHERE pick = 1) m ON c.games_id = m.games_id
