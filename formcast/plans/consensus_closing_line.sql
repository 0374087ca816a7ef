-- Median over bookmakers of each book's closing line per game, turned to each team's side.
WITH lines AS (
    SELECT * EXCLUDE (copy)
    FROM (SELECT *, row_number() OVER (PARTITION BY move_id) AS copy FROM line_moves)
    WHERE copy = 1
),
early AS (
    SELECT * FROM lines
    WHERE posted_at < try_strptime(regexp_extract(Link, '/games/([0-9]{8})', 1) || '13', '%Y%m%d%H')
),
closing AS (
    SELECT Link, book, Tm AS quoted, spread
    FROM (SELECT *, row_number() OVER (PARTITION BY Link, book ORDER BY posted_at DESC, move_id DESC) AS recency FROM early)
    WHERE recency = 1
),
sides AS (SELECT DISTINCT Link, Tm FROM games),
both_sides AS (
    SELECT Link, book, quoted AS Tm, spread FROM closing
    UNION ALL
    SELECT c.Link, c.book, s.Tm, -c.spread FROM closing c JOIN sides s ON s.Link = c.Link AND s.Tm <> c.quoted
)
SELECT Link, Tm, count(DISTINCT book) AS books, median(spread) AS median_spread, min(spread) AS min_spread,
    max(spread) AS max_spread
FROM both_sides
GROUP BY Link, Tm
