SELECT *, row_number() OVER (ORDER BY src_row) - 1 AS household_id
FROM raw10_households
WHERE nquest IS NOT NULL AND mnp IS NOT NULL AND nb_vd IS NOT NULL AND nb_2rm IS NOT NULL AND nb_velo IS NOT NULL
