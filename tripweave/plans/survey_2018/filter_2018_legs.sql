-- uses: clean_2018_legs filter_2018_persons
SELECT * FROM clean_2018_legs SEMI JOIN filter_2018_persons USING (person_id)
