"""Library tests. All compounds and measurements built here are synthetic."""
