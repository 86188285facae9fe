"""Where data comes from and goes to: input tables, the layered warehouse, landing files."""
