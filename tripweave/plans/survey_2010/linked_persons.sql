-- uses: linked_households
SELECT p.*, household_id, row_number() OVER (ORDER BY p.src_row, household_id) - 1 AS person_id
FROM raw10_persons p
JOIN linked_households USING (nquest)
WHERE np IS NOT NULL AND age IS NOT NULL
