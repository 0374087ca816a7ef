-- Pairs of tenures of one team whose date ranges share a day; a missing end runs forever.
SELECT a.Tm, a.tenure_id AS first_id, b.tenure_id AS second_id,
    CASE WHEN a.end_date IS NULL AND b.end_date IS NULL THEN NULL
        ELSE (least(coalesce(a.end_date, b.end_date), coalesce(b.end_date, a.end_date))
            - greatest(a.start_date, b.start_date) + 1)::INTEGER
    END AS overlap_days,
    (a.end_date IS NULL OR b.end_date IS NULL) AS open_ended
FROM coach_tenures a
JOIN coach_tenures b ON a.Tm = b.Tm AND a.tenure_id < b.tenure_id
WHERE greatest(a.start_date, b.start_date)
    <= coalesce(least(coalesce(a.end_date, b.end_date), coalesce(b.end_date, a.end_date)), DATE '9999-12-31')
