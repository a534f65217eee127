-- uses: filter_2010_persons filter_2010_trips
WITH chains AS (
    SELECT person_id,
           first(preceding_purpose ORDER BY trip_id) || '>' || string_agg(following_purpose, '>' ORDER BY trip_id)
               AS spelt
    FROM filter_2010_trips GROUP BY person_id
), patterns AS (
    SELECT coalesce(spelt, 'home') AS activity_chain, count(*) AS persons,
           coalesce(sum(person_weight), 0) AS total_weight
    FROM filter_2010_persons LEFT JOIN chains USING (person_id)
    GROUP BY ALL
)
SELECT *, 100 * total_weight / nullif(sum(total_weight) OVER (), 0) AS percentage,
       row_number() OVER (ORDER BY persons DESC, activity_chain) AS chain_rank
FROM patterns
