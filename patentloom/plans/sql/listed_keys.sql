FROM worklist_us
WHERE patent_num NOT IN (FROM missing_cells)
