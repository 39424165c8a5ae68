"""Domain tables built from the operators: cleaners, masters, summaries, analytics,
data-quality reports, estimates, models, the staged transform and the publish step."""
