-- uses: clean_2010_persons outsiders_2010
SELECT * FROM clean_2010_persons ANTI JOIN outsiders_2010 USING (person_id)
