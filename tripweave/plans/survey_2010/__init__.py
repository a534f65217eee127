"""The linked, cleaned and published tables of the 2010 survey."""
