-- Mean finite USD price per symbol and month, up to 00:00 UTC of the month's last day; non-zero means only.
SELECT symbol, CAST(date_trunc('month', ts) AS DATE) AS month_start, avg(price) AS usd_month_avg, count(*) AS ticks
FROM crypto_ticks
WHERE isfinite(price) AND ts <= CAST(last_day(CAST(ts AS DATE)) AS TIMESTAMPTZ)
GROUP BY 1, 2
HAVING avg(price) <> 0
