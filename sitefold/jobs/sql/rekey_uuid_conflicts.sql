-- Live persons of site f0001 and whether a central person holds the same uuid.
SELECT DISTINCT s.person_id AS source_id,
       EXISTS (SELECT 1 FROM person c WHERE c.db = 'central' AND c.uuid = s.uuid) AS uuid_clash
FROM person s WHERE s.db = 'f0001' AND s.voided = 0
