SELECT * REPLACE (if(isfinite(similarity), similarity::DOUBLE, NULL) AS similarity) FROM stored_pairs
