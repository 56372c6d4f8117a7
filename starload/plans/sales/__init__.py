"""The retail sales warehouse: staging, profiling, marketing transforms and the star schema."""
