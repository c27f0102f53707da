-- Compares every two people with one birth date. Right for names whose accents strip_accents knows.
WITH n AS (SELECT DISTINCT db, person_id,
                  lower(regexp_replace(strip_accents(coalesce(given_name, '') || coalesce(family_name, '')), '\P{L}', '', 'g')) AS name
           FROM person_name WHERE voided = 0),
     p AS (SELECT DISTINCT db, person_id, birthdate, upper(trim(gender)) AS sex, origin_site, person_id2, name
           FROM person JOIN n USING (db, person_id) WHERE voided = 0 AND name <> '')
SELECT s.db, s.person_id, c.person_id AS central_person_id, CAST(min(levenshtein(s.name, c.name)) AS INTEGER) AS edits
FROM p s JOIN p c ON c.birthdate = s.birthdate
WHERE s.db <> 'central' AND c.db = 'central' AND levenshtein(s.name, c.name) <= 2
  AND NOT coalesce(s.sex IN ('F', 'M') AND c.sex IN ('F', 'M') AND s.sex <> c.sex, false)
  AND NOT coalesce(c.origin_site = s.db AND c.person_id2 = s.person_id, false)
GROUP BY ALL
