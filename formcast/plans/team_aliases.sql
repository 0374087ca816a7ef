-- Every current and former team name with its team code and a matching key; a current name is listed once.
WITH names AS (
    SELECT FullTeam AS name, Tm, team_id, true AS is_current FROM teams
    UNION ALL
    SELECT unnest(aliases) AS name, Tm, team_id, false AS is_current FROM teams
)
SELECT name, Tm, any_value(team_id) AS team_id,
    lower(trim(regexp_replace(name, '\s+', ' ', 'g'))) AS name_key,
    bool_or(is_current) AS is_current
FROM names
GROUP BY name, Tm
