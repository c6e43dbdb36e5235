-- Yen per unit from EUR snapshots: largest valid JPY quote / largest valid quote of the currency.
WITH valid AS (
    SELECT * FROM fx_quotes WHERE base = 'EUR' AND isfinite(value) AND value > 0
)
SELECT v.quote_date, v.fetched_at, v.currency,
       (SELECT max(value) FROM valid j WHERE j.quote_date = v.quote_date AND j.fetched_at = v.fetched_at
          AND j.currency = 'JPY') / max(v.value) AS rate
FROM valid v
WHERE v.currency <> 'JPY'
  AND EXISTS (SELECT 1 FROM valid j WHERE j.quote_date = v.quote_date AND j.fetched_at = v.fetched_at
                AND j.currency = 'JPY')
GROUP BY v.quote_date, v.fetched_at, v.currency
