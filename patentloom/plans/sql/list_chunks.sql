SELECT *, row_idx // 5000 + 1 AS file_no
FROM (SELECT src_order, row_number() OVER (ORDER BY src_order) - 1 AS row_idx FROM worklist_prepared)
