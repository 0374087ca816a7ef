-- Last line per game, bookmaker and quoted team posted before kick-off (13:00 on the date in the Link).
WITH lines AS (
    SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY move_id) AS copy FROM line_moves) WHERE copy = 1
),
early AS (
    SELECT *,
        row_number() OVER (PARTITION BY Link, book, Tm ORDER BY posted_at DESC, move_id DESC) AS recency,
        count(*) OVER (PARTITION BY Link, book, Tm) AS lines
    FROM lines
    WHERE posted_at < try_strptime(regexp_extract(Link, '/games/([0-9]{8})', 1) || '13', '%Y%m%d%H')
)
SELECT Link, book, Tm, spread, total, moneyline, posted_at, lines
FROM early
WHERE recency = 1
