SELECT * FROM weighted_school_scores
