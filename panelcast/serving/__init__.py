"""Model serving outputs: request responses, rankings, projections and map tables."""
