"""Models that improve on the simple mean and median estimates used in data cleaning."""
