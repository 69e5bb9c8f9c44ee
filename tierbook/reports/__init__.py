"""Commission, performance, objective and history reports, computed in bulk for all years, reps and product lines."""
