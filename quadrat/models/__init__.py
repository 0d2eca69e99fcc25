"""Models trained on trip data: k-means, Gaussian mixtures, forecasting and travel time regression."""
