WITH e AS (SELECT DISTINCT db, encounter_id, patient_id, visit_id, encounter_datetime FROM encounter),
     v AS (SELECT DISTINCT db, visit_id, patient_id, voided, date_started,
                  coalesce(date_stopped, date_trunc('day', date_started) + INTERVAL 1 DAY - INTERVAL 1 MICROSECOND) AS until
           FROM visit)
SELECT e.db, e.encounter_id, any_value(e.visit_id) AS old_visit_id, count(v.visit_id) AS fitting_visits,
       arg_max(v.visit_id, (v.date_started, v.visit_id)) FILTER (v.visit_id IS NOT NULL) AS new_visit_id
FROM e LEFT JOIN v ON v.db = e.db AND v.patient_id = e.patient_id AND v.voided = 0
                  AND e.encounter_datetime BETWEEN v.date_started AND v.until
WHERE NOT EXISTS (SELECT 1 FROM visit x WHERE x.db = e.db AND x.visit_id = e.visit_id)
GROUP BY e.db, e.encounter_id
