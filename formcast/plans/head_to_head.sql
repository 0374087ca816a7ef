-- All-time record of each team against each opponent, over current games.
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
    FullTeam, Opp,
    count(*) AS games,
    count(*) FILTER (WHERE PF > PA) AS wins,
    count(*) FILTER (WHERE PF < PA) AS losses,
    count(*) FILTER (WHERE PF = PA) AS ties,
    sum(PF)::BIGINT AS points_for,
    sum(PA)::BIGINT AS points_against,
    max(Game_Date) AS last_met
FROM current
GROUP BY FullTeam, Opp
