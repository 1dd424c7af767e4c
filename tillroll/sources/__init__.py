"""Reading the raw shop extracts and writing the star-schema outputs."""
