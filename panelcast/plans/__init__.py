"""Cross-stage orchestration: the resumable prices-to-rankings pipeline and its audit."""
