-- Links whose current rows are not two mirrored team rows, with the failed checks in a fixed order.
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
pairs AS (
    SELECT Link, count(*) AS rows,
        arg_min(struct_pack(FullTeam, Opp, PF, PA, Result, Spread, Game_Date, Season,
            ToP := CASE WHEN isnan(Time_of_Possession) THEN NULL ELSE Time_of_Possession END, HA), games_id) AS a,
        arg_max(struct_pack(FullTeam, Opp, PF, PA, Result, Spread, Game_Date, Season,
            ToP := CASE WHEN isnan(Time_of_Possession) THEN NULL ELSE Time_of_Possession END, HA), games_id) AS b
    FROM current
    GROUP BY Link
),
checks AS (
    SELECT Link, rows, list_filter([
        CASE WHEN rows <> 2 THEN 'count' END,
        CASE WHEN rows = 2 AND coalesce(a.Opp <> b.FullTeam OR b.Opp <> a.FullTeam, true) THEN 'teams' END,
        CASE WHEN rows = 2 AND coalesce(a.PF <> b.PA OR b.PF <> a.PA, true) THEN 'score' END,
        CASE WHEN rows = 2 AND coalesce((a.Result = 1 AND b.Result = 1) OR (a.Result = 0 AND b.Result = 0 AND a.PF <> a.PA), true)
            THEN 'result' END,
        CASE WHEN rows = 2 AND coalesce(a.Spread + b.Spread <> 0, true) THEN 'spread' END,
        CASE WHEN rows = 2 AND coalesce(a.Game_Date <> b.Game_Date OR a.Season <> b.Season, true) THEN 'date' END,
        CASE WHEN rows = 2 AND coalesce(abs(a.ToP + b.ToP - 3600) > 1e-9, true) THEN 'possession' END,
        CASE WHEN rows = 2 AND coalesce(a.HA = 1 AND b.HA = 1, true) THEN 'home' END
    ], lambda x: x IS NOT NULL) AS failed
    FROM pairs
)
SELECT Link, rows, failed FROM checks WHERE len(failed) > 0
