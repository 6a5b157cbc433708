"""Column-level rules shared by the operators: labels, clock slots, slices."""
