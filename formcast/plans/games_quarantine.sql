-- One row per raw games row and broken rule, with the offending value as text.
SELECT games_id, 'week' AS reason, CAST(Game_Week AS VARCHAR) AS value
FROM games WHERE Game_Week IS NULL OR Game_Week < 1 OR Game_Week > 18
UNION ALL
SELECT games_id, 'weekday', Game_Day
FROM games WHERE Game_Day IS NULL OR Game_Day NOT IN ('Sun', 'Mon', 'Tue', 'Wed', 'Thu', 'Fri', 'Sat')
UNION ALL
SELECT games_id, 'record', Record
FROM games WHERE Record IS NULL OR NOT regexp_full_match(Record, '\s*[+-]?[0-9]+\s*/\s*[+-]?[0-9]+\s*')
UNION ALL
SELECT games_id, 'result', CAST(Result AS VARCHAR)
FROM games WHERE Result IS DISTINCT FROM CAST(PF > PA AS INTEGER)
UNION ALL
SELECT games_id, 'cover', CAST(Beat_Spread AS VARCHAR)
FROM games WHERE Beat_Spread IS DISTINCT FROM CAST(PF - PA + Spread > 0 AS INTEGER)
UNION ALL
SELECT games_id, 'nan', 'NaN'
FROM games WHERE isnan(Duration) OR isnan(Third_Down_Conv_) OR isnan(Fourth_Down_Conv_) OR isnan(Time_of_Possession) OR isnan(Spread) OR isnan(Over_Under) OR isnan(Temperature) OR isnan(Humidity) OR isnan(Wind)
UNION ALL
SELECT games_id, 'possession', CAST(Time_of_Possession AS VARCHAR)
FROM games WHERE NOT isnan(Time_of_Possession) AND (Time_of_Possession < 0 OR Time_of_Possession > 3600)
