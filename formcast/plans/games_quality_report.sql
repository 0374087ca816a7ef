-- Per column of the raw games table: nulls, NaNs, blank and padded text, and distinct non-null values.
SELECT 'games_id' AS column_name, count(*) AS rows, count(*) FILTER (WHERE games_id IS NULL) AS nulls,
    0 AS nans, 0 AS blanks, 0 AS padded, count(DISTINCT games_id) AS distinct_values
FROM games
UNION ALL
SELECT 'Tm' AS column_name, count(*) AS rows, count(*) FILTER (WHERE Tm IS NULL) AS nulls,
    0 AS nans, count(*) FILTER (WHERE trim(Tm) = '') AS blanks, count(*) FILTER (WHERE regexp_matches(Tm, '^\s|\s$|  ')) AS padded, count(DISTINCT Tm) AS distinct_values
FROM games
UNION ALL
SELECT 'FullTeam' AS column_name, count(*) AS rows, count(*) FILTER (WHERE FullTeam IS NULL) AS nulls,
    0 AS nans, count(*) FILTER (WHERE trim(FullTeam) = '') AS blanks, count(*) FILTER (WHERE regexp_matches(FullTeam, '^\s|\s$|  ')) AS padded, count(DISTINCT FullTeam) AS distinct_values
FROM games
UNION ALL
SELECT 'Opp' AS column_name, count(*) AS rows, count(*) FILTER (WHERE Opp IS NULL) AS nulls,
    0 AS nans, count(*) FILTER (WHERE trim(Opp) = '') AS blanks, count(*) FILTER (WHERE regexp_matches(Opp, '^\s|\s$|  ')) AS padded, count(DISTINCT Opp) AS distinct_values
FROM games
UNION ALL
SELECT 'Season' AS column_name, count(*) AS rows, count(*) FILTER (WHERE Season IS NULL) AS nulls,
    0 AS nans, 0 AS blanks, 0 AS padded, count(DISTINCT Season) AS distinct_values
FROM games
UNION ALL
SELECT 'Game_Week' AS column_name, count(*) AS rows, count(*) FILTER (WHERE Game_Week IS NULL) AS nulls,
    0 AS nans, 0 AS blanks, 0 AS padded, count(DISTINCT Game_Week) AS distinct_values
FROM games
UNION ALL
SELECT 'Game_Date' AS column_name, count(*) AS rows, count(*) FILTER (WHERE Game_Date IS NULL) AS nulls,
    0 AS nans, 0 AS blanks, 0 AS padded, count(DISTINCT Game_Date) AS distinct_values
FROM games
UNION ALL
SELECT 'Game_Day' AS column_name, count(*) AS rows, count(*) FILTER (WHERE Game_Day IS NULL) AS nulls,
    0 AS nans, count(*) FILTER (WHERE trim(Game_Day) = '') AS blanks, count(*) FILTER (WHERE regexp_matches(Game_Day, '^\s|\s$|  ')) AS padded, count(DISTINCT Game_Day) AS distinct_values
FROM games
UNION ALL
SELECT 'Record' AS column_name, count(*) AS rows, count(*) FILTER (WHERE Record IS NULL) AS nulls,
    0 AS nans, count(*) FILTER (WHERE trim(Record) = '') AS blanks, count(*) FILTER (WHERE regexp_matches(Record, '^\s|\s$|  ')) AS padded, count(DISTINCT Record) AS distinct_values
FROM games
UNION ALL
SELECT 'Beat_Spread' AS column_name, count(*) AS rows, count(*) FILTER (WHERE Beat_Spread IS NULL) AS nulls,
    0 AS nans, 0 AS blanks, 0 AS padded, count(DISTINCT Beat_Spread) AS distinct_values
FROM games
UNION ALL
SELECT 'Result' AS column_name, count(*) AS rows, count(*) FILTER (WHERE Result IS NULL) AS nulls,
    0 AS nans, 0 AS blanks, 0 AS padded, count(DISTINCT Result) AS distinct_values
FROM games
UNION ALL
SELECT 'PF' AS column_name, count(*) AS rows, count(*) FILTER (WHERE PF IS NULL) AS nulls,
    0 AS nans, 0 AS blanks, 0 AS padded, count(DISTINCT PF) AS distinct_values
FROM games
UNION ALL
SELECT 'PA' AS column_name, count(*) AS rows, count(*) FILTER (WHERE PA IS NULL) AS nulls,
    0 AS nans, 0 AS blanks, 0 AS padded, count(DISTINCT PA) AS distinct_values
FROM games
UNION ALL
SELECT 'First_Downs' AS column_name, count(*) AS rows, count(*) FILTER (WHERE First_Downs IS NULL) AS nulls,
    0 AS nans, 0 AS blanks, 0 AS padded, count(DISTINCT First_Downs) AS distinct_values
FROM games
UNION ALL
SELECT 'Total_Yards' AS column_name, count(*) AS rows, count(*) FILTER (WHERE Total_Yards IS NULL) AS nulls,
    0 AS nans, 0 AS blanks, 0 AS padded, count(DISTINCT Total_Yards) AS distinct_values
FROM games
UNION ALL
SELECT 'Turnovers' AS column_name, count(*) AS rows, count(*) FILTER (WHERE Turnovers IS NULL) AS nulls,
    0 AS nans, 0 AS blanks, 0 AS padded, count(DISTINCT Turnovers) AS distinct_values
FROM games
UNION ALL
SELECT 'Penalties' AS column_name, count(*) AS rows, count(*) FILTER (WHERE Penalties IS NULL) AS nulls,
    0 AS nans, 0 AS blanks, 0 AS padded, count(DISTINCT Penalties) AS distinct_values
FROM games
UNION ALL
SELECT 'Penalty_Yards' AS column_name, count(*) AS rows, count(*) FILTER (WHERE Penalty_Yards IS NULL) AS nulls,
    0 AS nans, 0 AS blanks, 0 AS padded, count(DISTINCT Penalty_Yards) AS distinct_values
FROM games
UNION ALL
SELECT 'Duration' AS column_name, count(*) AS rows, count(*) FILTER (WHERE Duration IS NULL) AS nulls,
    count(*) FILTER (WHERE isnan(Duration)) AS nans, 0 AS blanks, 0 AS padded, count(DISTINCT Duration) AS distinct_values
FROM games
UNION ALL
SELECT 'Third_Down_Conv_' AS column_name, count(*) AS rows, count(*) FILTER (WHERE Third_Down_Conv_ IS NULL) AS nulls,
    count(*) FILTER (WHERE isnan(Third_Down_Conv_)) AS nans, 0 AS blanks, 0 AS padded, count(DISTINCT Third_Down_Conv_) AS distinct_values
FROM games
UNION ALL
SELECT 'Fourth_Down_Conv_' AS column_name, count(*) AS rows, count(*) FILTER (WHERE Fourth_Down_Conv_ IS NULL) AS nulls,
    count(*) FILTER (WHERE isnan(Fourth_Down_Conv_)) AS nans, 0 AS blanks, 0 AS padded, count(DISTINCT Fourth_Down_Conv_) AS distinct_values
FROM games
UNION ALL
SELECT 'Time_of_Possession' AS column_name, count(*) AS rows, count(*) FILTER (WHERE Time_of_Possession IS NULL) AS nulls,
    count(*) FILTER (WHERE isnan(Time_of_Possession)) AS nans, 0 AS blanks, 0 AS padded, count(DISTINCT Time_of_Possession) AS distinct_values
FROM games
UNION ALL
SELECT 'Spread' AS column_name, count(*) AS rows, count(*) FILTER (WHERE Spread IS NULL) AS nulls,
    count(*) FILTER (WHERE isnan(Spread)) AS nans, 0 AS blanks, 0 AS padded, count(DISTINCT Spread) AS distinct_values
FROM games
UNION ALL
SELECT 'Rest' AS column_name, count(*) AS rows, count(*) FILTER (WHERE Rest IS NULL) AS nulls,
    0 AS nans, 0 AS blanks, 0 AS padded, count(DISTINCT Rest) AS distinct_values
FROM games
UNION ALL
SELECT 'Coach' AS column_name, count(*) AS rows, count(*) FILTER (WHERE Coach IS NULL) AS nulls,
    0 AS nans, count(*) FILTER (WHERE trim(Coach) = '') AS blanks, count(*) FILTER (WHERE regexp_matches(Coach, '^\s|\s$|  ')) AS padded, count(DISTINCT Coach) AS distinct_values
FROM games
UNION ALL
SELECT 'Stadium' AS column_name, count(*) AS rows, count(*) FILTER (WHERE Stadium IS NULL) AS nulls,
    0 AS nans, count(*) FILTER (WHERE trim(Stadium) = '') AS blanks, count(*) FILTER (WHERE regexp_matches(Stadium, '^\s|\s$|  ')) AS padded, count(DISTINCT Stadium) AS distinct_values
FROM games
UNION ALL
SELECT 'Surface' AS column_name, count(*) AS rows, count(*) FILTER (WHERE Surface IS NULL) AS nulls,
    0 AS nans, count(*) FILTER (WHERE trim(Surface) = '') AS blanks, count(*) FILTER (WHERE regexp_matches(Surface, '^\s|\s$|  ')) AS padded, count(DISTINCT Surface) AS distinct_values
FROM games
UNION ALL
SELECT 'Roof' AS column_name, count(*) AS rows, count(*) FILTER (WHERE Roof IS NULL) AS nulls,
    0 AS nans, count(*) FILTER (WHERE trim(Roof) = '') AS blanks, count(*) FILTER (WHERE regexp_matches(Roof, '^\s|\s$|  ')) AS padded, count(DISTINCT Roof) AS distinct_values
FROM games
UNION ALL
SELECT 'HA' AS column_name, count(*) AS rows, count(*) FILTER (WHERE HA IS NULL) AS nulls,
    0 AS nans, 0 AS blanks, 0 AS padded, count(DISTINCT HA) AS distinct_values
FROM games
UNION ALL
SELECT 'Attendance' AS column_name, count(*) AS rows, count(*) FILTER (WHERE Attendance IS NULL) AS nulls,
    0 AS nans, 0 AS blanks, 0 AS padded, count(DISTINCT Attendance) AS distinct_values
FROM games
UNION ALL
SELECT 'Over_Under' AS column_name, count(*) AS rows, count(*) FILTER (WHERE Over_Under IS NULL) AS nulls,
    count(*) FILTER (WHERE isnan(Over_Under)) AS nans, 0 AS blanks, 0 AS padded, count(DISTINCT Over_Under) AS distinct_values
FROM games
UNION ALL
SELECT 'Temperature' AS column_name, count(*) AS rows, count(*) FILTER (WHERE Temperature IS NULL) AS nulls,
    count(*) FILTER (WHERE isnan(Temperature)) AS nans, 0 AS blanks, 0 AS padded, count(DISTINCT Temperature) AS distinct_values
FROM games
UNION ALL
SELECT 'Humidity' AS column_name, count(*) AS rows, count(*) FILTER (WHERE Humidity IS NULL) AS nulls,
    count(*) FILTER (WHERE isnan(Humidity)) AS nans, 0 AS blanks, 0 AS padded, count(DISTINCT Humidity) AS distinct_values
FROM games
UNION ALL
SELECT 'Wind' AS column_name, count(*) AS rows, count(*) FILTER (WHERE Wind IS NULL) AS nulls,
    count(*) FILTER (WHERE isnan(Wind)) AS nans, 0 AS blanks, 0 AS padded, count(DISTINCT Wind) AS distinct_values
FROM games
UNION ALL
SELECT 'Link' AS column_name, count(*) AS rows, count(*) FILTER (WHERE Link IS NULL) AS nulls,
    0 AS nans, count(*) FILTER (WHERE trim(Link) = '') AS blanks, count(*) FILTER (WHERE regexp_matches(Link, '^\s|\s$|  ')) AS padded, count(DISTINCT Link) AS distinct_values
FROM games
UNION ALL
SELECT 'Start_Time' AS column_name, count(*) AS rows, count(*) FILTER (WHERE Start_Time IS NULL) AS nulls,
    0 AS nans, count(*) FILTER (WHERE trim(Start_Time) = '') AS blanks, count(*) FILTER (WHERE regexp_matches(Start_Time, '^\s|\s$|  ')) AS padded, count(DISTINCT Start_Time) AS distinct_values
FROM games
UNION ALL
SELECT 'scraped_at' AS column_name, count(*) AS rows, count(*) FILTER (WHERE scraped_at IS NULL) AS nulls,
    0 AS nans, 0 AS blanks, 0 AS padded, count(DISTINCT scraped_at) AS distinct_values
FROM games
