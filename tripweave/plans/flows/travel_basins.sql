-- uses: commune_trips study_communes
WITH RECURSIVE strongest AS (
    SELECT orcomm AS commune_id, destcomm AS main_destination
    FROM commune_trips
    WHERE preceding_purpose = 'home' AND orcomm <> destcomm
    GROUP BY orcomm, destcomm
    QUALIFY row_number() OVER (PARTITION BY orcomm ORDER BY count(*) DESC, destcomm) = 1
), edges AS (
    SELECT commune_id AS member, main_destination AS neighbour FROM strongest
    UNION SELECT main_destination, commune_id FROM strongest
), connected AS (
    SELECT commune_id, commune_id AS member FROM study_communes
    UNION SELECT commune_id, neighbour FROM connected JOIN edges USING (member)
)
SELECT commune_id, main_destination, min(member) AS basin_id, count(*) AS basin_size
FROM connected
LEFT JOIN strongest USING (commune_id)
GROUP BY ALL
