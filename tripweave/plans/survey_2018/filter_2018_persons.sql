-- uses: clean_2018_persons outsiders_2018
SELECT * FROM clean_2018_persons ANTI JOIN outsiders_2018 USING (person_id)
