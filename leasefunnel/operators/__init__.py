"""DataFrame operators that build the marts: activity rows, metrics, locations, rosters."""
