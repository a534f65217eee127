SELECT src_row, ident, np, nd, make_timestamp(epoch_us(l.entered_at)) AS entered_at
FROM raw18_legs l
WHERE ident IS NOT NULL AND np IS NOT NULL AND nd IS NOT NULL
  AND NOT EXISTS (
      FROM raw18_trips t
      WHERE t.ident = l.ident AND t.np = l.np AND t.nd = l.nd
        AND abs(epoch_us(t.entered_at) - epoch_us(l.entered_at)) <= 3600000000
  )
