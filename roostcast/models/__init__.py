"""Statistical models of stations, weather and egg laying."""
