"""Data quality: cleaning metrics, primary and foreign key checks, and invalid row quarantine."""
