-- Raw games rows that pass the load rules, NaN read as null.
SELECT games_id, FullTeam, Season, Game_Week,
    CASE WHEN isnan(Temperature) THEN NULL ELSE Temperature END AS Temperature, CASE WHEN isnan(Humidity) THEN NULL ELSE Humidity END AS Humidity, CASE WHEN isnan(Wind) THEN NULL ELSE Wind END AS Wind, Result, scraped_at
FROM games
WHERE Result IN (0, 1) AND HA IN (0, 1)
    AND (Game_Week IS NULL OR Game_Week BETWEEN 1 AND 18)
    AND PF >= 0 AND PA >= 0
    AND Game_Date BETWEEN make_date(Season, 1, 1) AND make_date(Season + 1, 3, 31)
