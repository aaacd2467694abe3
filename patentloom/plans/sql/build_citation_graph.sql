SELECT citing, cited,
       count(*) FILTER (side = 'backward') AS n_backward_rows,
       count(*) FILTER (side = 'forward') AS n_forward_rows,
       count(*) FILTER (cited_by = 'examiner') > 0 AS by_examiner
FROM links
GROUP BY citing, cited
