"""velostar package."""
