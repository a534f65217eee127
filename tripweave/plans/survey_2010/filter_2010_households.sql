-- uses: clean_2010_households filter_2010_persons
SELECT * FROM clean_2010_households SEMI JOIN filter_2010_persons USING (household_id)
