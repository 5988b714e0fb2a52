"""Jobs over the tables of one folder: each takes (spark, folder) and returns a DataFrame."""
