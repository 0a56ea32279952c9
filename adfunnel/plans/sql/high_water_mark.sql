SELECT coalesce(date_trunc('second', max(updated_at)), TIMESTAMP '1998-01-01 23:59:59') AS cursor FROM funnel_report
