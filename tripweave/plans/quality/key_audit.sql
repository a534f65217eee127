WITH entries AS (
    SELECT 'raw18_trips' AS table_name, [ident, np, nd] AS key,
           [resdep, ordep, destdep, modp_h7] AS texts, [interne_idf, poids, orhor, desthor, dportee] AS numbers,
           false AS is_orphan
    FROM raw18_trips
    UNION ALL
    SELECT 'raw18_legs', [ident, np, nd, nt], [moyen], [],
           NOT EXISTS (FROM raw18_trips t WHERE t.ident = l.ident AND t.np = l.np AND t.nd = l.nd)
    FROM raw18_legs l
    UNION ALL
    SELECT 'raw10_households', [nquest], [resdep, rescomm],
           [poidsm, nb_velo, nb_vd, nb_2rm, revenu, mnp, household_income], false
    FROM raw10_households
    UNION ALL
    SELECT 'raw10_persons', [nquest, np], [resdep], [poidsp, sexe, age, permvp, perm2rm, abontc, occp, nbdepl, cs8],
           NOT EXISTS (FROM raw10_households h WHERE h.nquest = p.nquest)
    FROM raw10_persons p
    UNION ALL
    SELECT 'raw10_trips', [nquest, np, nd], [ordep, destdep, orcomm, destcomm],
           [orh, orm, desth, destm, dportee, modp_h7, ormot_h9, destmot_h9, ormot, destmot],
           NOT EXISTS (FROM raw10_persons p WHERE p.nquest = t.nquest AND p.np = t.np)
    FROM raw10_trips t
), keys AS (
    SELECT table_name, list_count(key) = len(key) AS is_whole, bool_or(is_orphan) AS is_orphan, count(*) AS copies,
           count(DISTINCT (texts, [if(isnan(number), NULL, number) FOR number IN numbers])) AS variants
    FROM entries
    GROUP BY table_name, key
)
SELECT table_name,
       coalesce(sum(copies), 0)::BIGINT AS total_rows,
       coalesce(sum(copies) FILTER (WHERE NOT is_whole), 0)::BIGINT AS null_key_rows,
       count(*) FILTER (WHERE is_whole AND copies > 1) AS repeated_keys,
       count(*) FILTER (WHERE is_whole AND variants > 1) AS conflicting_keys,
       coalesce(sum(copies) FILTER (WHERE is_whole AND is_orphan), 0)::BIGINT AS orphan_rows
FROM unnest(['raw18_trips', 'raw18_legs', 'raw10_households', 'raw10_persons', 'raw10_trips']) AS audited(table_name)
LEFT JOIN keys USING (table_name)
GROUP BY table_name
