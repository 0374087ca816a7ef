-- References that point nowhere: unknown team codes and opponents in games, lines for unknown games, unknown venues.
SELECT 'game_team' AS kind, CAST(games_id AS VARCHAR) AS ref, Tm AS value
FROM games WHERE Tm NOT IN (SELECT Tm FROM teams)
UNION ALL
SELECT 'game_opponent', CAST(games_id AS VARCHAR), Opp
FROM games WHERE Opp NOT IN (SELECT FullTeam FROM teams)
UNION ALL
SELECT DISTINCT 'line_game', CAST(move_id AS VARCHAR), Link
FROM line_moves WHERE Link NOT IN (SELECT Link FROM games)
UNION ALL
SELECT 'team_venue', CAST(team_id AS VARCHAR), CAST(venue_id AS VARCHAR)
FROM teams WHERE venue_id NOT IN (SELECT venue_id FROM venues)
