"""DataFrame operators: landing and de-duplication, appointment cohorts,
contact matching, grids and pivots, ranking, distributed numbering, connected
components and table-shaping helpers."""
