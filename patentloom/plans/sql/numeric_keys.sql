SELECT src_order, appln_nr_original, whole AS number
FROM worklist_nl JOIN numbers ON cell = appln_nr_original
