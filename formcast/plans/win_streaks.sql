-- Longest winning and losing runs per team season in week order (ties break runs), and the run at the end.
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
games_in_order AS (
    SELECT FullTeam, Season, Game_Week, games_id, CASE WHEN PF > PA THEN 1 WHEN PF < PA THEN -1 ELSE 0 END AS o
    FROM current
    WHERE Game_Week IS NOT NULL
),
numbered AS (
    SELECT *,
        row_number() OVER (PARTITION BY FullTeam, Season ORDER BY Game_Week, games_id)
            - row_number() OVER (PARTITION BY FullTeam, Season, o ORDER BY Game_Week, games_id) AS run
    FROM games_in_order
),
runs AS (
    SELECT FullTeam, Season, o, run, count(*) AS len, min(Game_Week) AS start_week,
        max(Game_Week * 1000000000000 + games_id) AS last_key
    FROM numbered
    GROUP BY FullTeam, Season, o, run
)
SELECT
    FullTeam, Season,
    coalesce(max(len) FILTER (WHERE o = 1), 0)::INTEGER AS longest_win,
    arg_min(start_week, -len * 1000 + start_week) FILTER (WHERE o = 1)::INTEGER AS win_start_week,
    coalesce(max(len) FILTER (WHERE o = -1), 0)::INTEGER AS longest_loss,
    arg_min(start_week, -len * 1000 + start_week) FILTER (WHERE o = -1)::INTEGER AS loss_start_week,
    arg_max(o * len, last_key)::INTEGER AS current_streak
FROM runs
GROUP BY FullTeam, Season
