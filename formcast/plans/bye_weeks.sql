-- Weeks 1..18 without a row, rows without a week, and weeks with more than one row, per team and season.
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
    SELECT FullTeam, Season, count(*) AS games, count(*) FILTER (WHERE Game_Week IS NULL) AS null_week_rows,
        list(Game_Week) FILTER (WHERE Game_Week IS NOT NULL) AS weeks
    FROM current
    GROUP BY FullTeam, Season
)
SELECT
    FullTeam, Season, games,
    list_filter(range(1, 19), lambda w: NOT list_contains(coalesce(weeks, []), w))::INTEGER[] AS missing_weeks,
    null_week_rows,
    list_sort(list_distinct(list_filter(coalesce(weeks, []), lambda w: len(list_filter(weeks, lambda v: v = w)) > 1)))::INTEGER[]
        AS repeated_weeks
FROM per_team
