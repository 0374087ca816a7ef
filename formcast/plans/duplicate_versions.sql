-- Logical game keys scraped more than once: version count, first and latest row ids, columns that changed between them.
WITH versions AS (
    SELECT *,
        count(*) OVER k AS versions,
        row_number() OVER (PARTITION BY FullTeam, Season, Game_Week ORDER BY scraped_at ASC, games_id ASC) AS from_first,
        row_number() OVER (PARTITION BY FullTeam, Season, Game_Week ORDER BY scraped_at DESC, games_id DESC) AS from_last
    FROM games
    WINDOW k AS (PARTITION BY FullTeam, Season, Game_Week)
),
firsts AS (SELECT * FROM versions WHERE from_first = 1 AND versions >= 2),
lasts AS (SELECT * FROM versions WHERE from_last = 1 AND versions >= 2)
SELECT f.FullTeam, f.Season, f.Game_Week, f.versions, f.games_id AS first_id, l.games_id AS latest_id,
    list_filter([
        CASE WHEN f.Attendance IS DISTINCT FROM l.Attendance THEN 'Attendance' END,
        CASE WHEN f.Beat_Spread IS DISTINCT FROM l.Beat_Spread THEN 'Beat_Spread' END,
        CASE WHEN f.Coach IS DISTINCT FROM l.Coach THEN 'Coach' END,
        CASE WHEN f.Duration IS DISTINCT FROM l.Duration THEN 'Duration' END,
        CASE WHEN f.First_Downs IS DISTINCT FROM l.First_Downs THEN 'First_Downs' END,
        CASE WHEN f.Fourth_Down_Conv_ IS DISTINCT FROM l.Fourth_Down_Conv_ THEN 'Fourth_Down_Conv_' END,
        CASE WHEN f.FullTeam IS DISTINCT FROM l.FullTeam THEN 'FullTeam' END,
        CASE WHEN f.Game_Date IS DISTINCT FROM l.Game_Date THEN 'Game_Date' END,
        CASE WHEN f.Game_Day IS DISTINCT FROM l.Game_Day THEN 'Game_Day' END,
        CASE WHEN f.Game_Week IS DISTINCT FROM l.Game_Week THEN 'Game_Week' END,
        CASE WHEN f.HA IS DISTINCT FROM l.HA THEN 'HA' END,
        CASE WHEN f.Humidity IS DISTINCT FROM l.Humidity THEN 'Humidity' END,
        CASE WHEN f.Link IS DISTINCT FROM l.Link THEN 'Link' END,
        CASE WHEN f.Opp IS DISTINCT FROM l.Opp THEN 'Opp' END,
        CASE WHEN f.Over_Under IS DISTINCT FROM l.Over_Under THEN 'Over_Under' END,
        CASE WHEN f.PA IS DISTINCT FROM l.PA THEN 'PA' END,
        CASE WHEN f.PF IS DISTINCT FROM l.PF THEN 'PF' END,
        CASE WHEN f.Penalties IS DISTINCT FROM l.Penalties THEN 'Penalties' END,
        CASE WHEN f.Penalty_Yards IS DISTINCT FROM l.Penalty_Yards THEN 'Penalty_Yards' END,
        CASE WHEN f.Record IS DISTINCT FROM l.Record THEN 'Record' END,
        CASE WHEN f.Rest IS DISTINCT FROM l.Rest THEN 'Rest' END,
        CASE WHEN f.Result IS DISTINCT FROM l.Result THEN 'Result' END,
        CASE WHEN f.Roof IS DISTINCT FROM l.Roof THEN 'Roof' END,
        CASE WHEN f.Season IS DISTINCT FROM l.Season THEN 'Season' END,
        CASE WHEN f.Spread IS DISTINCT FROM l.Spread THEN 'Spread' END,
        CASE WHEN f.Stadium IS DISTINCT FROM l.Stadium THEN 'Stadium' END,
        CASE WHEN f.Start_Time IS DISTINCT FROM l.Start_Time THEN 'Start_Time' END,
        CASE WHEN f.Surface IS DISTINCT FROM l.Surface THEN 'Surface' END,
        CASE WHEN f.Temperature IS DISTINCT FROM l.Temperature THEN 'Temperature' END,
        CASE WHEN f.Third_Down_Conv_ IS DISTINCT FROM l.Third_Down_Conv_ THEN 'Third_Down_Conv_' END,
        CASE WHEN f.Time_of_Possession IS DISTINCT FROM l.Time_of_Possession THEN 'Time_of_Possession' END,
        CASE WHEN f.Tm IS DISTINCT FROM l.Tm THEN 'Tm' END,
        CASE WHEN f.Total_Yards IS DISTINCT FROM l.Total_Yards THEN 'Total_Yards' END,
        CASE WHEN f.Turnovers IS DISTINCT FROM l.Turnovers THEN 'Turnovers' END,
        CASE WHEN f.Wind IS DISTINCT FROM l.Wind THEN 'Wind' END
    ], lambda x: x IS NOT NULL) AS changed
FROM firsts f
JOIN lasts l
    ON f.FullTeam = l.FullTeam AND f.Season = l.Season AND f.Game_Week IS NOT DISTINCT FROM l.Game_Week
