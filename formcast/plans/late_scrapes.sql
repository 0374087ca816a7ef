-- Scrape delay per season over all rows: days from Game_Date to the date of scraped_at.
WITH d AS (SELECT Season, (CAST(scraped_at AS DATE) - Game_Date)::INTEGER AS delay_days FROM games)
SELECT
    Season,
    count(*) AS rows,
    count(*) FILTER (WHERE delay_days > 14) AS late_rows,
    max(delay_days)::INTEGER AS max_delay_days,
    quantile_disc(delay_days, 0.5)::INTEGER AS median_delay_days
FROM d
GROUP BY Season
