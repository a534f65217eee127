SELECT DISTINCT *, date_trunc('month', make_timestamp(epoch_us(changed_at)))::DATE AS change_month
FROM trip_corrections
WHERE ident IS NOT NULL AND np IS NOT NULL AND nd IS NOT NULL AND change_kind IN ('upsert', 'delete')
