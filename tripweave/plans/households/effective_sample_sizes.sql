-- uses: filter_2010_persons
SELECT departement_id, count(*) AS persons, sum(person_weight) AS total_weight,
       persons / (1 + var_pop(person_weight) / pow(avg(person_weight), 2)) AS effective_persons,
       persons / effective_persons AS design_effect
FROM (SELECT unnest([departement_id, 'all']) AS departement_id, person_weight FROM filter_2010_persons)
WHERE person_weight > 0
GROUP BY departement_id
