SELECT l.src_row AS leg_row, t.src_row AS trip_row, ident, np, nd, nt,
       nullif(moyen, '') AS moyen,
       nullif(resdep, '') AS resdep,
       interne_idf,
       if(isnan(poids), NULL, poids) AS poids,
       nullif(ordep, '') AS ordep,
       nullif(destdep, '') AS destdep,
       if(isnan(orhor), NULL, orhor) AS orhor,
       if(isnan(desthor), NULL, desthor) AS desthor,
       if(isnan(dportee), NULL, dportee) AS dportee,
       nullif(modp_h7, '') AS modp_h7
FROM raw18_legs l
LEFT JOIN raw18_trips t USING (ident, np, nd)
WHERE l.nd IS NOT NULL
  AND EXISTS (FROM raw18_trips k WHERE k.ident = l.ident AND k.np = l.np AND k.nd IS NOT NULL)
