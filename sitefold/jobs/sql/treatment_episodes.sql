-- An order starts an episode if no other one covers or touches the moment at which it starts.
WITH o AS (SELECT DISTINCT order_id, patient_id, date_activated AS started,
                  coalesce(least(auto_expire_date, date_stopped), TIMESTAMP 'infinity') AS ended
           FROM care_order
           WHERE db = 'central' AND voided = 0 AND order_action IS DISTINCT FROM 'DISCONTINUE'
             AND order_id IN (SELECT order_id FROM drug_order WHERE db = 'central')),
     p AS (SELECT * FROM o WHERE ended > started),
     s AS (SELECT DISTINCT patient_id, started FROM p
           WHERE NOT EXISTS (SELECT 1 FROM p q WHERE q.patient_id = p.patient_id
                             AND q.started < p.started AND q.ended >= p.started)),
     g AS (SELECT s.patient_id, s.started, max(p.ended) AS ended, count(*) AS orders
           FROM p ASOF JOIN s ON p.patient_id = s.patient_id AND p.started >= s.started
           GROUP BY s.patient_id, s.started)
SELECT patient_id, row_number() OVER w AS episode, started,
       CASE WHEN isfinite(ended) THEN ended END AS ended, orders,
       (epoch_us(started) - epoch_us(lag(ended) OVER w)) // 86400000000 AS gap_days
FROM g WINDOW w AS (PARTITION BY patient_id ORDER BY started)
