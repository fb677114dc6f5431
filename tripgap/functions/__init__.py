"""Column expressions for exact arithmetic, wall-clock timestamps, geometry and the H3 grid."""
