-- uses: mode_totals decoded_2018_trips
WITH listed AS (
    SELECT classification, mode FROM mode_totals
    UNION SELECT 'mode_5', mode_5 FROM decoded_2018_trips
    UNION SELECT 'mode_7', mode_7 FROM decoded_2018_trips
)
SELECT 'MS_' || classification AS modal_share_id, mode, coalesce(total_weight, 0) AS nb_trips_W,
       100 * nb_trips_W / nullif(sum(total_weight) OVER (PARTITION BY classification), 0) AS percentage,
       row_number() OVER (
           ORDER BY list_position(['mode_5', 'intermode_5', 'mode_7', 'intermode_7'], classification), mode
       )::INTEGER AS report_rank
FROM listed
LEFT JOIN mode_totals USING (classification, mode)
