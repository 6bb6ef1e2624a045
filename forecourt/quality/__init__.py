"""Data quality rules, per-layer check suites and the quality gate for warnings."""
