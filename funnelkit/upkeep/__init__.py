"""Table upkeep as set-based Spark jobs: a table and a batch of changes in,
the next version of the table out.  Writers create new versions and never
overwrite the version being read, so a stopped job can simply be rerun."""
