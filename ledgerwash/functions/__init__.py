"""Column expression helpers. Invalid input produces null instead of raising an error."""
