"""Table-level operators: keys, rule checks, derived columns, hierarchy walks, ranking."""
