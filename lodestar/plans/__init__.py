"""Plans: the star models, reports, audits and load jobs."""
