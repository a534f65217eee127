-- uses: valid_corrections
WITH merged AS (
    SELECT * FROM raw18_trips ANTI JOIN valid_corrections USING (ident, np, nd)
    WHERE ident IS NOT NULL AND np IS NOT NULL AND nd IS NOT NULL
    UNION ALL BY NAME
    SELECT * FROM valid_corrections
    QUALIFY row_number() OVER (PARTITION BY ident, np, nd ORDER BY changed_at DESC, change_id DESC) = 1
        AND change_kind = 'upsert'
)
SELECT src_row, change_id, ident, np, nd, resdep, interne_idf, if(isnan(poids), NULL, poids) AS poids, ordep, destdep,
       if(isnan(orhor), NULL, orhor) AS orhor, if(isnan(desthor), NULL, desthor) AS desthor,
       if(isnan(dportee), NULL, dportee) AS dportee, modp_h7
FROM merged
