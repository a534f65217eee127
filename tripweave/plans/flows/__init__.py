"""Origin-destination flows, trip distances and trip timing."""
