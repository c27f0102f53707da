WITH
sites AS (SELECT db AS site FROM (SELECT db FROM person UNION SELECT db FROM patient_program UNION SELECT db FROM visit UNION SELECT db FROM encounter UNION SELECT db FROM care_order UNION SELECT db FROM obs) WHERE db <> 'central'),
persons AS (SELECT DISTINCT person_id, origin_site, person_id2 FROM person WHERE db = 'central'),
patient_program_pairs AS (
    SELECT DISTINCT s.db AS site, s.patient_program_id AS source_id, c.patient_program_id AS central_id,
        p.person_id IS NULL OR p.origin_site IS NULL AS unknown,
        coalesce(p.origin_site = s.db AND p.person_id2 = s.patient_id, false) AS fits,
        coalesce(s.voided, 0) <> coalesce(c.voided, 0) AS voided,
        s.program_id IS DISTINCT FROM c.program_id
        OR s.date_enrolled IS DISTINCT FROM c.date_enrolled
        OR s.date_completed IS DISTINCT FROM c.date_completed
        OR s.outcome_concept_id IS DISTINCT FROM c.outcome_concept_id AS content
    FROM patient_program s JOIN patient_program c ON c.uuid = s.uuid AND c.db = 'central'
    LEFT JOIN persons p ON p.person_id = c.patient_id
    WHERE s.db <> 'central'
),
visit_pairs AS (
    SELECT DISTINCT s.db AS site, s.visit_id AS source_id, c.visit_id AS central_id,
        p.person_id IS NULL OR p.origin_site IS NULL AS unknown,
        coalesce(p.origin_site = s.db AND p.person_id2 = s.patient_id, false) AS fits,
        coalesce(s.voided, 0) <> coalesce(c.voided, 0) AS voided,
        s.visit_type_id IS DISTINCT FROM c.visit_type_id
        OR s.date_started IS DISTINCT FROM c.date_started
        OR s.date_stopped IS DISTINCT FROM c.date_stopped
        OR s.indication_concept_id IS DISTINCT FROM c.indication_concept_id AS content
    FROM visit s JOIN visit c ON c.uuid = s.uuid AND c.db = 'central'
    LEFT JOIN persons p ON p.person_id = c.patient_id
    WHERE s.db <> 'central'
),
encounter_pairs AS (
    SELECT DISTINCT s.db AS site, s.encounter_id AS source_id, c.encounter_id AS central_id,
        p.person_id IS NULL OR p.origin_site IS NULL AS unknown,
        coalesce(p.origin_site = s.db AND p.person_id2 = s.patient_id, false) AS fits,
        coalesce(s.voided, 0) <> coalesce(c.voided, 0) AS voided,
        s.encounter_type IS DISTINCT FROM c.encounter_type
        OR s.form_id IS DISTINCT FROM c.form_id
        OR s.encounter_datetime IS DISTINCT FROM c.encounter_datetime AS content
    FROM encounter s JOIN encounter c ON c.uuid = s.uuid AND c.db = 'central'
    LEFT JOIN persons p ON p.person_id = c.patient_id
    WHERE s.db <> 'central'
),
care_order_pairs AS (
    SELECT DISTINCT s.db AS site, s.order_id AS source_id, c.order_id AS central_id,
        p.person_id IS NULL OR p.origin_site IS NULL AS unknown,
        coalesce(p.origin_site = s.db AND p.person_id2 = s.patient_id, false) AS fits,
        coalesce(s.voided, 0) <> coalesce(c.voided, 0) AS voided,
        s.order_type_id IS DISTINCT FROM c.order_type_id
        OR s.concept_id IS DISTINCT FROM c.concept_id
        OR s.instructions IS DISTINCT FROM c.instructions
        OR s.date_activated IS DISTINCT FROM c.date_activated
        OR s.auto_expire_date IS DISTINCT FROM c.auto_expire_date
        OR s.date_stopped IS DISTINCT FROM c.date_stopped
        OR s.order_reason IS DISTINCT FROM c.order_reason
        OR s.urgency IS DISTINCT FROM c.urgency
        OR s.order_number IS DISTINCT FROM c.order_number
        OR s.order_action IS DISTINCT FROM c.order_action
        OR s.care_setting IS DISTINCT FROM c.care_setting
        OR s.accession_number IS DISTINCT FROM c.accession_number AS content
    FROM care_order s JOIN care_order c ON c.uuid = s.uuid AND c.db = 'central'
    LEFT JOIN persons p ON p.person_id = c.patient_id
    WHERE s.db <> 'central'
),
obs_pairs AS (
    SELECT DISTINCT s.db AS site, s.obs_id AS source_id, c.obs_id AS central_id,
        p.person_id IS NULL OR p.origin_site IS NULL AS unknown,
        coalesce(p.origin_site = s.db AND p.person_id2 = s.person_id, false) AS fits,
        coalesce(s.voided, 0) <> coalesce(c.voided, 0) AS voided,
        s.concept_id IS DISTINCT FROM c.concept_id
        OR s.obs_datetime IS DISTINCT FROM c.obs_datetime
        OR s.value_coded IS DISTINCT FROM c.value_coded
        OR s.value_numeric IS DISTINCT FROM c.value_numeric
        OR s.value_datetime IS DISTINCT FROM c.value_datetime
        OR s.value_text IS DISTINCT FROM c.value_text
        OR s.comments IS DISTINCT FROM c.comments
        OR s.status IS DISTINCT FROM c.status
        OR s.interpretation IS DISTINCT FROM c.interpretation AS content
    FROM obs s JOIN obs c ON c.uuid = s.uuid AND c.db = 'central'
    LEFT JOIN persons p ON p.person_id = c.person_id
    WHERE s.db <> 'central'
)
SELECT site, 'patient_program' AS table_name, count(x.source_id) AS pairs,
    count(*) FILTER (WHERE NOT unknown AND NOT fits) AS owner_wrong,
    count(*) FILTER (WHERE unknown) AS owner_unknown,
    count(*) FILTER (WHERE voided) AS voided_differs,
    count(*) FILTER (WHERE content) AS content_differs
FROM sites LEFT JOIN patient_program_pairs x USING (site) GROUP BY site
UNION ALL
SELECT site, 'visit' AS table_name, count(x.source_id) AS pairs,
    count(*) FILTER (WHERE NOT unknown AND NOT fits) AS owner_wrong,
    count(*) FILTER (WHERE unknown) AS owner_unknown,
    count(*) FILTER (WHERE voided) AS voided_differs,
    count(*) FILTER (WHERE content) AS content_differs
FROM sites LEFT JOIN visit_pairs x USING (site) GROUP BY site
UNION ALL
SELECT site, 'encounter' AS table_name, count(x.source_id) AS pairs,
    count(*) FILTER (WHERE NOT unknown AND NOT fits) AS owner_wrong,
    count(*) FILTER (WHERE unknown) AS owner_unknown,
    count(*) FILTER (WHERE voided) AS voided_differs,
    count(*) FILTER (WHERE content) AS content_differs
FROM sites LEFT JOIN encounter_pairs x USING (site) GROUP BY site
UNION ALL
SELECT site, 'care_order' AS table_name, count(x.source_id) AS pairs,
    count(*) FILTER (WHERE NOT unknown AND NOT fits) AS owner_wrong,
    count(*) FILTER (WHERE unknown) AS owner_unknown,
    count(*) FILTER (WHERE voided) AS voided_differs,
    count(*) FILTER (WHERE content) AS content_differs
FROM sites LEFT JOIN care_order_pairs x USING (site) GROUP BY site
UNION ALL
SELECT site, 'obs' AS table_name, count(x.source_id) AS pairs,
    count(*) FILTER (WHERE NOT unknown AND NOT fits) AS owner_wrong,
    count(*) FILTER (WHERE unknown) AS owner_unknown,
    count(*) FILTER (WHERE voided) AS voided_differs,
    count(*) FILTER (WHERE content) AS content_differs
FROM sites LEFT JOIN obs_pairs x USING (site) GROUP BY site
