"""Column expressions shared by the operators: time grids and token rules."""
