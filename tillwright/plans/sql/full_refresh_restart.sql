SELECT run_no, layer, table_name,
       row_count * if(layer = 'audit' AND run_no = 3, 2, 1) AS row_count,
       if(run_no = 3, 3, 1) AS written_by
FROM (SELECT *, unnest([1, 2, 3]) AS run_no FROM full_refresh)
WHERE layer IN ('silver', 'audit', 'gold')
