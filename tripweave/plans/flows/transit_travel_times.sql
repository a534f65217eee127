-- uses: commune_trips
WITH RECURSIVE rides AS (
    SELECT * FROM commune_trips WHERE mode = 'pt' AND trip_duration > 0 AND orcomm <> destcomm
), network AS (
    SELECT orcomm, destcomm, list_sort(list(trip_duration))[(count(*) + 1) // 2] AS seconds FROM rides GROUP BY ALL
), hubs AS (
    SELECT orcomm AS hub FROM rides GROUP BY orcomm
    QUALIFY row_number() OVER (PARTITION BY left(orcomm, 2) ORDER BY count(*) DESC, orcomm) = 1
), best (hub, commune_id, travel_seconds, links) USING KEY (hub, commune_id) AS (
    SELECT hub, hub, 0::DOUBLE, 0 FROM hubs
    UNION ALL
    SELECT frontier.hub, destcomm, min(frontier.travel_seconds + seconds), min(frontier.links) + 1
    FROM best frontier
    JOIN network ON orcomm = frontier.commune_id
    LEFT JOIN recurring.best known ON known.hub = frontier.hub AND known.commune_id = destcomm
    WHERE frontier.travel_seconds + seconds < coalesce(known.travel_seconds, 'infinity'::DOUBLE)
    GROUP BY frontier.hub, destcomm
)
SELECT hub AS hub_commune_id, commune_id, travel_seconds, links FROM best
