"""Market basket analysis, duplicate detection and models trained on the sales facts."""
