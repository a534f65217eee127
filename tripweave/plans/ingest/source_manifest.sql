WITH required AS (
    SELECT DISTINCT delivery,
           unnest(['survey_2018.xlsx', 'Menages_semaine.csv', 'Personnes_semaine.csv', 'Deplacements_semaine.csv'])
               AS file_name
    FROM survey_files
), sized AS (
    SELECT delivery, file_name, if(file_name = 'survey_2018.xlsx', 2018, 2010) AS survey,
           max(nullif(octet_length(file_bytes), 0)) AS size_bytes
    FROM required LEFT JOIN survey_files USING (delivery, file_name)
    GROUP BY ALL
)
SELECT delivery, file_name, survey, size_bytes IS NOT NULL AS is_present, size_bytes,
       bool_and(size_bytes IS NOT NULL) OVER (PARTITION BY delivery, survey) AS survey_complete
FROM sized
