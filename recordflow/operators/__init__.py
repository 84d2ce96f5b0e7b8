"""Table rules and order-dependent operators: unique keys, upserts, dense ids, neighbours, components."""
