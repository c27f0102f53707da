-- Site f0001 extract per table: rows read, exact repeats, rows breaking a key, rows kept.
SELECT table_name, rows_read, repeated_rows, quarantined,
       CAST(rows_read - repeated_rows - quarantined AS BIGINT) AS rows_kept
FROM (
SELECT 0 AS o, 'person' AS table_name,
       CAST((SELECT count(*) FROM person WHERE db = 'f0001') AS BIGINT) AS rows_read,
       CAST((SELECT count(*) FROM person WHERE db = 'f0001') - (SELECT count(*) FROM (SELECT DISTINCT * FROM person WHERE db = 'f0001')) AS BIGINT) AS repeated_rows,
       CAST((SELECT count(*) FROM (SELECT DISTINCT * FROM person WHERE db = 'f0001') r WHERE person_id IS NULL OR uuid IS NULL
             OR person_id IN (SELECT person_id FROM (SELECT DISTINCT * FROM person WHERE db = 'f0001') GROUP BY person_id HAVING count(*) > 1)) AS BIGINT) AS quarantined
UNION ALL
SELECT 1 AS o, 'person_name' AS table_name,
       CAST((SELECT count(*) FROM person_name WHERE db = 'f0001') AS BIGINT) AS rows_read,
       CAST((SELECT count(*) FROM person_name WHERE db = 'f0001') - (SELECT count(*) FROM (SELECT DISTINCT * FROM person_name WHERE db = 'f0001')) AS BIGINT) AS repeated_rows,
       CAST((SELECT count(*) FROM (SELECT DISTINCT * FROM person_name WHERE db = 'f0001') r WHERE person_name_id IS NULL OR uuid IS NULL
             OR person_name_id IN (SELECT person_name_id FROM (SELECT DISTINCT * FROM person_name WHERE db = 'f0001') GROUP BY person_name_id HAVING count(*) > 1)) AS BIGINT) AS quarantined
UNION ALL
SELECT 2 AS o, 'person_address' AS table_name,
       CAST((SELECT count(*) FROM person_address WHERE db = 'f0001') AS BIGINT) AS rows_read,
       CAST((SELECT count(*) FROM person_address WHERE db = 'f0001') - (SELECT count(*) FROM (SELECT DISTINCT * FROM person_address WHERE db = 'f0001')) AS BIGINT) AS repeated_rows,
       CAST((SELECT count(*) FROM (SELECT DISTINCT * FROM person_address WHERE db = 'f0001') r WHERE person_address_id IS NULL OR uuid IS NULL
             OR person_address_id IN (SELECT person_address_id FROM (SELECT DISTINCT * FROM person_address WHERE db = 'f0001') GROUP BY person_address_id HAVING count(*) > 1)) AS BIGINT) AS quarantined
UNION ALL
SELECT 3 AS o, 'user_account' AS table_name,
       CAST((SELECT count(*) FROM user_account WHERE db = 'f0001') AS BIGINT) AS rows_read,
       CAST((SELECT count(*) FROM user_account WHERE db = 'f0001') - (SELECT count(*) FROM (SELECT DISTINCT * FROM user_account WHERE db = 'f0001')) AS BIGINT) AS repeated_rows,
       CAST((SELECT count(*) FROM (SELECT DISTINCT * FROM user_account WHERE db = 'f0001') r WHERE user_id IS NULL OR uuid IS NULL
             OR user_id IN (SELECT user_id FROM (SELECT DISTINCT * FROM user_account WHERE db = 'f0001') GROUP BY user_id HAVING count(*) > 1)) AS BIGINT) AS quarantined
UNION ALL
SELECT 4 AS o, 'provider' AS table_name,
       CAST((SELECT count(*) FROM provider WHERE db = 'f0001') AS BIGINT) AS rows_read,
       CAST((SELECT count(*) FROM provider WHERE db = 'f0001') - (SELECT count(*) FROM (SELECT DISTINCT * FROM provider WHERE db = 'f0001')) AS BIGINT) AS repeated_rows,
       CAST((SELECT count(*) FROM (SELECT DISTINCT * FROM provider WHERE db = 'f0001') r WHERE provider_id IS NULL OR uuid IS NULL
             OR provider_id IN (SELECT provider_id FROM (SELECT DISTINCT * FROM provider WHERE db = 'f0001') GROUP BY provider_id HAVING count(*) > 1)) AS BIGINT) AS quarantined
UNION ALL
SELECT 5 AS o, 'patient' AS table_name,
       CAST((SELECT count(*) FROM patient WHERE db = 'f0001') AS BIGINT) AS rows_read,
       CAST((SELECT count(*) FROM patient WHERE db = 'f0001') - (SELECT count(*) FROM (SELECT DISTINCT * FROM patient WHERE db = 'f0001')) AS BIGINT) AS repeated_rows,
       CAST((SELECT count(*) FROM (SELECT DISTINCT * FROM patient WHERE db = 'f0001') r WHERE patient_id IS NULL
             OR patient_id IN (SELECT patient_id FROM (SELECT DISTINCT * FROM patient WHERE db = 'f0001') GROUP BY patient_id HAVING count(*) > 1)) AS BIGINT) AS quarantined
UNION ALL
SELECT 6 AS o, 'patient_program' AS table_name,
       CAST((SELECT count(*) FROM patient_program WHERE db = 'f0001') AS BIGINT) AS rows_read,
       CAST((SELECT count(*) FROM patient_program WHERE db = 'f0001') - (SELECT count(*) FROM (SELECT DISTINCT * FROM patient_program WHERE db = 'f0001')) AS BIGINT) AS repeated_rows,
       CAST((SELECT count(*) FROM (SELECT DISTINCT * FROM patient_program WHERE db = 'f0001') r WHERE patient_program_id IS NULL OR uuid IS NULL
             OR patient_program_id IN (SELECT patient_program_id FROM (SELECT DISTINCT * FROM patient_program WHERE db = 'f0001') GROUP BY patient_program_id HAVING count(*) > 1)) AS BIGINT) AS quarantined
UNION ALL
SELECT 7 AS o, 'visit' AS table_name,
       CAST((SELECT count(*) FROM visit WHERE db = 'f0001') AS BIGINT) AS rows_read,
       CAST((SELECT count(*) FROM visit WHERE db = 'f0001') - (SELECT count(*) FROM (SELECT DISTINCT * FROM visit WHERE db = 'f0001')) AS BIGINT) AS repeated_rows,
       CAST((SELECT count(*) FROM (SELECT DISTINCT * FROM visit WHERE db = 'f0001') r WHERE visit_id IS NULL OR uuid IS NULL
             OR visit_id IN (SELECT visit_id FROM (SELECT DISTINCT * FROM visit WHERE db = 'f0001') GROUP BY visit_id HAVING count(*) > 1)) AS BIGINT) AS quarantined
UNION ALL
SELECT 8 AS o, 'encounter' AS table_name,
       CAST((SELECT count(*) FROM encounter WHERE db = 'f0001') AS BIGINT) AS rows_read,
       CAST((SELECT count(*) FROM encounter WHERE db = 'f0001') - (SELECT count(*) FROM (SELECT DISTINCT * FROM encounter WHERE db = 'f0001')) AS BIGINT) AS repeated_rows,
       CAST((SELECT count(*) FROM (SELECT DISTINCT * FROM encounter WHERE db = 'f0001') r WHERE encounter_id IS NULL OR uuid IS NULL
             OR encounter_id IN (SELECT encounter_id FROM (SELECT DISTINCT * FROM encounter WHERE db = 'f0001') GROUP BY encounter_id HAVING count(*) > 1)) AS BIGINT) AS quarantined
UNION ALL
SELECT 9 AS o, 'care_order' AS table_name,
       CAST((SELECT count(*) FROM care_order WHERE db = 'f0001') AS BIGINT) AS rows_read,
       CAST((SELECT count(*) FROM care_order WHERE db = 'f0001') - (SELECT count(*) FROM (SELECT DISTINCT * FROM care_order WHERE db = 'f0001')) AS BIGINT) AS repeated_rows,
       CAST((SELECT count(*) FROM (SELECT DISTINCT * FROM care_order WHERE db = 'f0001') r WHERE order_id IS NULL OR uuid IS NULL
             OR order_id IN (SELECT order_id FROM (SELECT DISTINCT * FROM care_order WHERE db = 'f0001') GROUP BY order_id HAVING count(*) > 1)) AS BIGINT) AS quarantined
UNION ALL
SELECT 10 AS o, 'obs' AS table_name,
       CAST((SELECT count(*) FROM obs WHERE db = 'f0001') AS BIGINT) AS rows_read,
       CAST((SELECT count(*) FROM obs WHERE db = 'f0001') - (SELECT count(*) FROM (SELECT DISTINCT * FROM obs WHERE db = 'f0001')) AS BIGINT) AS repeated_rows,
       CAST((SELECT count(*) FROM (SELECT DISTINCT * FROM obs WHERE db = 'f0001') r WHERE obs_id IS NULL OR uuid IS NULL
             OR obs_id IN (SELECT obs_id FROM (SELECT DISTINCT * FROM obs WHERE db = 'f0001') GROUP BY obs_id HAVING count(*) > 1)) AS BIGINT) AS quarantined
) ORDER BY o
