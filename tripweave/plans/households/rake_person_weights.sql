-- uses: linked_persons filter_2010_persons study_departments
WITH RECURSIVE residents AS (
    SELECT person_id, poidsp,
           [resdep, if(sexe IN (1, 2), sexe, 0)::VARCHAR,
            ((age >= 18)::INTEGER + (age >= 35)::INTEGER + (age >= 65)::INTEGER)::VARCHAR] AS margins
    FROM linked_persons
    WHERE poidsp > 0 AND NOT isnan(poidsp) AND resdep IN (FROM study_departments)
), targeted AS (
    SELECT *, [sum(poidsp) OVER (PARTITION BY margins[1]), sum(poidsp) OVER (PARTITION BY margins[2]),
               sum(poidsp) OVER (PARTITION BY margins[3])] AS targets
    FROM residents
), raked AS (
    SELECT *, poidsp AS weight, 0 AS step FROM targeted SEMI JOIN filter_2010_persons USING (person_id)
    UNION ALL
    SELECT person_id, poidsp, margins, targets,
           weight * targets[step % 3 + 1] / sum(weight) OVER (PARTITION BY margins[step % 3 + 1]), step + 1
    FROM raked
    WHERE step < 60
)
SELECT person_id, poidsp AS person_weight, weight AS raked_weight FROM raked WHERE step = 60
