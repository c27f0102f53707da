-- uuids held by rows of more than one database, per table.
SELECT 'person' AS table_name, uuid, CAST(count(DISTINCT db) AS BIGINT) AS db_count,
       bool_or(db = 'central') AS central_holds
FROM person WHERE uuid IS NOT NULL GROUP BY uuid HAVING count(DISTINCT db) > 1
UNION ALL
SELECT 'person_name' AS table_name, uuid, CAST(count(DISTINCT db) AS BIGINT) AS db_count,
       bool_or(db = 'central') AS central_holds
FROM person_name WHERE uuid IS NOT NULL GROUP BY uuid HAVING count(DISTINCT db) > 1
UNION ALL
SELECT 'person_address' AS table_name, uuid, CAST(count(DISTINCT db) AS BIGINT) AS db_count,
       bool_or(db = 'central') AS central_holds
FROM person_address WHERE uuid IS NOT NULL GROUP BY uuid HAVING count(DISTINCT db) > 1
UNION ALL
SELECT 'user_account' AS table_name, uuid, CAST(count(DISTINCT db) AS BIGINT) AS db_count,
       bool_or(db = 'central') AS central_holds
FROM user_account WHERE uuid IS NOT NULL GROUP BY uuid HAVING count(DISTINCT db) > 1
UNION ALL
SELECT 'provider' AS table_name, uuid, CAST(count(DISTINCT db) AS BIGINT) AS db_count,
       bool_or(db = 'central') AS central_holds
FROM provider WHERE uuid IS NOT NULL GROUP BY uuid HAVING count(DISTINCT db) > 1
UNION ALL
SELECT 'patient_program' AS table_name, uuid, CAST(count(DISTINCT db) AS BIGINT) AS db_count,
       bool_or(db = 'central') AS central_holds
FROM patient_program WHERE uuid IS NOT NULL GROUP BY uuid HAVING count(DISTINCT db) > 1
UNION ALL
SELECT 'visit' AS table_name, uuid, CAST(count(DISTINCT db) AS BIGINT) AS db_count,
       bool_or(db = 'central') AS central_holds
FROM visit WHERE uuid IS NOT NULL GROUP BY uuid HAVING count(DISTINCT db) > 1
UNION ALL
SELECT 'encounter' AS table_name, uuid, CAST(count(DISTINCT db) AS BIGINT) AS db_count,
       bool_or(db = 'central') AS central_holds
FROM encounter WHERE uuid IS NOT NULL GROUP BY uuid HAVING count(DISTINCT db) > 1
UNION ALL
SELECT 'care_order' AS table_name, uuid, CAST(count(DISTINCT db) AS BIGINT) AS db_count,
       bool_or(db = 'central') AS central_holds
FROM care_order WHERE uuid IS NOT NULL GROUP BY uuid HAVING count(DISTINCT db) > 1
UNION ALL
SELECT 'obs' AS table_name, uuid, CAST(count(DISTINCT db) AS BIGINT) AS db_count,
       bool_or(db = 'central') AS central_holds
FROM obs WHERE uuid IS NOT NULL GROUP BY uuid HAVING count(DISTINCT db) > 1
