-- uses: purpose_book
WITH ends AS (
    SELECT src_row, unnest([0, 1]) AS side, unnest([ormot, destmot]) AS detail, unnest([ormot_h9, destmot_h9]) AS code
    FROM raw10_trips
), decoded AS (
    SELECT src_row, side, coalesce(purpose, 'other') AS short,
           CASE WHEN detail BETWEEN 1 AND 3 OR detail IN (34, 35) THEN 'home'
                WHEN detail BETWEEN 11 AND 14 THEN 'work'
                WHEN detail BETWEEN 15 AND 17 OR detail BETWEEN 41 AND 47 THEN 'leisure'
                WHEN detail BETWEEN 21 AND 27 THEN 'education'
                WHEN detail BETWEEN 31 AND 33 THEN 'shop'
                ELSE 'other'
           END AS detailed
    FROM ends LEFT JOIN purpose_book USING (code)
)
SELECT src_row, arg_min(detailed, side) AS preceding_purpose, arg_max(detailed, side) AS following_purpose,
       bool_and(detailed = short) AS is_consistent
FROM decoded
GROUP BY src_row
