"""Functions that build report DataFrames from transaction or upload DataFrames."""
