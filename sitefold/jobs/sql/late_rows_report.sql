-- Site rows created at or before the site's last merge that never reached central.
WITH sites AS (SELECT d.site, (SELECT max(date_created) FROM person p WHERE p.db = 'central' AND p.origin_site = d.site) AS watermark
               FROM (SELECT DISTINCT db AS site FROM (SELECT db FROM person UNION SELECT db FROM visit UNION SELECT db FROM encounter UNION SELECT db FROM obs) WHERE db <> 'central') d)
SELECT s.site, 'visit' AS table_name, s.watermark,
       CAST((SELECT count(*) FROM (SELECT DISTINCT visit_id, uuid, date_created FROM visit WHERE db = s.site) r
             WHERE r.date_created <= s.watermark
               AND NOT EXISTS (SELECT 1 FROM visit c WHERE c.db = 'central' AND c.uuid = r.uuid))
            AS BIGINT) AS late_rows
FROM sites s
UNION ALL
SELECT s.site, 'encounter' AS table_name, s.watermark,
       CAST((SELECT count(*) FROM (SELECT DISTINCT encounter_id, uuid, date_created FROM encounter WHERE db = s.site) r
             WHERE r.date_created <= s.watermark
               AND NOT EXISTS (SELECT 1 FROM encounter c WHERE c.db = 'central' AND c.uuid = r.uuid))
            AS BIGINT) AS late_rows
FROM sites s
UNION ALL
SELECT s.site, 'obs' AS table_name, s.watermark,
       CAST((SELECT count(*) FROM (SELECT DISTINCT obs_id, uuid, date_created FROM obs WHERE db = s.site) r
             WHERE r.date_created <= s.watermark
               AND NOT EXISTS (SELECT 1 FROM obs c WHERE c.db = 'central' AND c.uuid = r.uuid))
            AS BIGINT) AS late_rows
FROM sites s
