"""Income, vehicle ownership, shared rides, sampling and weighting for the 2010 households."""
