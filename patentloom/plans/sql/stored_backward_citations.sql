FROM patent_citations
