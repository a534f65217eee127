WITH pauses AS (
    SELECT *, epoch_us(entered_at) AS micros,
           micros - lag(epoch_us(entered_at)) OVER (PARTITION BY ident ORDER BY entered_at, src_row) AS pause
    FROM raw18_trips
    WHERE ident IS NOT NULL
), numbered AS (
    SELECT *, sum(if(pause > 1800000000, 1, 0)) OVER (PARTITION BY ident ORDER BY entered_at, src_row) AS sitting
    FROM pauses
)
SELECT ident, make_timestamp(min(micros)) AS started_at, make_timestamp(max(micros)) AS ended_at,
       count(*) AS trips, count(DISTINCT np) AS persons
FROM numbered
GROUP BY ident, sitting
