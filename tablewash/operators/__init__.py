"""DataFrame operators: changes, cleaning, analysis, validation, profiling."""
