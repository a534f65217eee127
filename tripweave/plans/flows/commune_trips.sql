-- uses: filter_2010_trips linked_trips study_communes
SELECT t.*, orcomm, destcomm
FROM filter_2010_trips t
JOIN linked_trips USING (trip_id)
WHERE orcomm IN (FROM study_communes) AND destcomm IN (FROM study_communes)
