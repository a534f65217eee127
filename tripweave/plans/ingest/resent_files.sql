SELECT file_path, min(file_path) OVER (PARTITION BY file_bytes) AS original_path,
       octet_length(file_bytes) AS size_bytes
FROM survey_files
WHERE file_name IN ('survey_2018.xlsx', 'Menages_semaine.csv', 'Personnes_semaine.csv', 'Deplacements_semaine.csv')
  AND octet_length(file_bytes) > 0
QUALIFY file_path <> original_path
