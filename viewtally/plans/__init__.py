"""Multi-step plans: backfills and whole-application runs."""
