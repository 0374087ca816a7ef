-- Record, point totals and averages per team and season over current games.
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
    FullTeam, Season,
    count(*) AS games,
    count(*) FILTER (WHERE PF > PA) AS wins,
    count(*) FILTER (WHERE PF < PA) AS losses,
    count(*) FILTER (WHERE PF = PA) AS ties,
    sum(PF)::BIGINT AS points_for,
    sum(PA)::BIGINT AS points_against,
    avg(PF) AS avg_pf,
    avg(PA) AS avg_pa,
    avg(Total_Yards) AS avg_total_yards,
    sum(Turnovers)::BIGINT AS turnovers,
    avg(CASE WHEN isnan(Time_of_Possession) THEN NULL ELSE Time_of_Possession END) AS avg_time_of_possession,
    (count(*) FILTER (WHERE PF > PA) + count(*) FILTER (WHERE PF = PA) / 2.0) / count(*) AS win_pct
FROM current
GROUP BY FullTeam, Season
