-- A currency's missing month takes the previous month's real row, flagged; one month at most.
WITH spine AS (
    SELECT f.currency, CAST(unnest(generate_series(min(f.month_start), (SELECT max(month_start) FROM fx_rates),
                                                   INTERVAL 1 MONTH)) AS DATE) AS month_start
    FROM fx_rates f GROUP BY f.currency
)
SELECT s.currency, s.month_start,
       coalesce(r.rate_month_avg, p.rate_month_avg) AS rate_month_avg,
       CASE WHEN r.currency IS NOT NULL THEN r.rate_ttm ELSE p.rate_ttm END AS rate_ttm,
       coalesce(r.source, p.source) AS source,
       r.currency IS NULL AS is_carried
FROM spine s
LEFT JOIN fx_rates r ON r.currency = s.currency AND r.month_start = s.month_start
LEFT JOIN fx_rates p ON p.currency = s.currency AND p.month_start = CAST(s.month_start - INTERVAL 1 MONTH AS DATE)
WHERE r.currency IS NOT NULL OR p.currency IS NOT NULL
