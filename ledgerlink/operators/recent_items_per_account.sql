SELECT * FROM recent_candidates
