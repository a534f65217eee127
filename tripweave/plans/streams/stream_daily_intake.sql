WITH distinct_entries AS (
    SELECT * EXCLUDE (src_row) REPLACE (
               if(isnan(poids), NULL, poids) AS poids, if(isnan(orhor), NULL, orhor) AS orhor,
               if(isnan(desthor), NULL, desthor) AS desthor, if(isnan(dportee), NULL, dportee) AS dportee),
           count(*) AS copies
    FROM raw18_trips
    GROUP BY ALL
)
SELECT make_timestamp(epoch_us(entered_at))::DATE AS entry_day,
       coalesce(left(resdep, 2), 'unknown') AS departement_id,
       count(*) AS entries,
       sum(copies - 1)::BIGINT AS resent_rows,
       count(*) FILTER (WHERE orhor IS NULL OR desthor IS NULL) AS untimed_entries
FROM distinct_entries
GROUP BY ALL
