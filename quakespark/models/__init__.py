"""MLlib models: magnitude regression and k-means seismic zones."""
