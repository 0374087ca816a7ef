-- Mean final win percentage of the opponents each team played per season, skipping opponents without rows.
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
records AS (
    SELECT FullTeam, Season, count(*) AS games,
        (count(*) FILTER (WHERE PF > PA) + count(*) FILTER (WHERE PF = PA) / 2.0) / count(*) AS own_win_pct
    FROM current GROUP BY FullTeam, Season
),
faced AS (
    SELECT c.FullTeam, c.Season, o.own_win_pct AS opp_pct
    FROM current c LEFT JOIN records o ON o.FullTeam = c.Opp AND o.Season = c.Season
)
SELECT r.FullTeam, r.Season, r.games, r.own_win_pct, avg(f.opp_pct) AS sos,
    count(*) FILTER (WHERE f.opp_pct IS NULL) AS opp_rows_missing
FROM records r JOIN faced f ON f.FullTeam = r.FullTeam AND f.Season = r.Season
GROUP BY r.FullTeam, r.Season, r.games, r.own_win_pct
