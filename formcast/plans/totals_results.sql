-- Over, under and push counts per season; each game once through its smallest games_id per Link.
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
games_once AS (
    SELECT * FROM (SELECT *, min(games_id) OVER (PARTITION BY Link) AS first_id FROM current)
    WHERE games_id = first_id AND Over_Under IS NOT NULL AND NOT isnan(Over_Under)
)
SELECT
    Season,
    count(*) AS games,
    count(*) FILTER (WHERE PF + PA > Over_Under) AS overs,
    count(*) FILTER (WHERE PF + PA < Over_Under) AS unders,
    count(*) FILTER (WHERE PF + PA = Over_Under) AS pushes,
    count(*) FILTER (WHERE PF + PA > Over_Under)
        / nullif(count(*) FILTER (WHERE PF + PA > Over_Under) + count(*) FILTER (WHERE PF + PA < Over_Under), 0)::DOUBLE
        AS over_rate,
    avg(PF + PA) AS avg_total_points,
    avg(Over_Under) AS avg_line
FROM games_once
GROUP BY Season
