"""Stream processing of incoming 2018 fieldwork data."""
