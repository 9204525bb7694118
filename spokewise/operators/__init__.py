"""Table operators: latest state, upsert, type-2 history, ranking, interval joins and checks."""
