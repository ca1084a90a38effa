"""Urban growth and agriculture analyses, computed across all municipalities."""
