SELECT age,
       CAST(row_number() OVER (PARTITION BY age ORDER BY spent DESC, uid) AS INTEGER) AS place,
       uid, CAST(spent AS DECIMAL(28, 2)) AS amount,
       CAST(spent AS DOUBLE) / nullif(CAST(sum(spent) OVER (PARTITION BY age) AS DOUBLE), 0)
           AS spend_share
FROM (SELECT age, uid, sum(amount) AS spent FROM priced_orders WHERE uid IS NOT NULL GROUP BY ALL)
QUALIFY place <= 10
