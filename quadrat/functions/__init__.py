"""Column expressions: geometry, time, statistics and the SQL functions built from them."""
