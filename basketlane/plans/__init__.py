"""Multi-step jobs with side effects: loads with quarantine, the daily refresh, deletes,
the event intake with stored results, and feed-file processing with audits."""
