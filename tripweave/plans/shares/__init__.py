"""Modal shares, their breakdowns and their sampling error."""
