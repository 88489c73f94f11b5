"""DataFrame-to-DataFrame operators: reports, totals, constraints, hierarchy, admission."""
