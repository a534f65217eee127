"""The cleaned and published tables of the 2018 survey."""
