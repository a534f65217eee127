-- uses: leg_code_book
WITH inspected AS (
    SELECT 'raw18_trips.modp_h7' AS source_column, src_row, modp_h7 AS code,
           modp_h7 IN ('A1_TC', 'A2_Voiture conducteur', 'A3_Voiture passger', 'A4_2RM', 'A5_Vélo', 'A6_Autres',
                       'A7_Marche') AS is_known
    FROM raw18_trips
    UNION ALL
    SELECT 'raw18_legs.moyen', src_row, if(moyen IS NULL, NULL, split_part(moyen, ',', 1)),
           split_part(moyen, ',', 1) IN (SELECT code FROM leg_code_book)
    FROM raw18_legs
    UNION ALL
    SELECT 'raw10_trips.modp_h7', src_row, modp_h7::VARCHAR, modp_h7 BETWEEN 1 AND 7 FROM raw10_trips
    UNION ALL
    SELECT 'raw10_trips.ormot_h9', src_row, ormot_h9::VARCHAR, ormot_h9 BETWEEN 1 AND 9 FROM raw10_trips
    UNION ALL
    SELECT 'raw10_trips.destmot_h9', src_row, destmot_h9::VARCHAR, destmot_h9 BETWEEN 1 AND 9 FROM raw10_trips
)
SELECT source_column, code, count(*) AS row_count, min(src_row) AS first_src_row
FROM inspected
WHERE is_known IS NOT TRUE
GROUP BY ALL
