"""Table-level operators: cleaning, staging, warehouse, marts, reports,
profiling and data checks. Each takes and returns DataFrames."""
