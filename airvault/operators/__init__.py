"""DataFrame operators: planning, station catalogue, explorer reads and audits."""
