WITH amounts AS (
    SELECT DISTINCT transaction_id, account_id, amount FROM booked WHERE amount IS NOT NULL
),
medians AS (
    SELECT account_id, list(amount ORDER BY amount)[(count(*) + 1) // 2] AS median_amount
    FROM amounts GROUP BY account_id HAVING count(*) >= 10
),
distances AS (
    SELECT *, abs(amount::DECIMAL(28, 2) - median_amount) AS distance
    FROM amounts JOIN medians USING (account_id)
),
spreads AS (
    SELECT account_id, list(distance ORDER BY distance)[(count(*) + 1) // 2] AS spread
    FROM distances GROUP BY account_id
)
SELECT transaction_id, account_id, amount, median_amount, spread::DECIMAL(19, 2) AS median_deviation
FROM distances JOIN spreads USING (account_id) WHERE spread > 0 AND distance > 10 * spread
