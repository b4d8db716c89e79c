"""Machine learning models for rental prices, floor areas, bookings, segments and sentiment."""
