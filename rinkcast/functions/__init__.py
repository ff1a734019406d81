"""Column expressions for game rules and forecast calculations."""
