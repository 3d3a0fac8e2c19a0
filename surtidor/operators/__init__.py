"""DataFrame transformations, one module per subject (staging, prices, stations, permits, ...)."""
