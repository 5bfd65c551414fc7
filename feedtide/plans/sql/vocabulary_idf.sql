SELECT term, term_index, occurrences, doc_freq, idf FROM top_terms
