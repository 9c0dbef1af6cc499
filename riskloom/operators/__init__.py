"""Generic DataFrame operators with no lending-specific logic. Keys and thresholds are passed as arguments."""
