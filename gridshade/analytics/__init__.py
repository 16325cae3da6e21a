"""Reports and checks for the curtailment estimate, as functions that return lazy DataFrames."""
