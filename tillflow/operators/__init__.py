"""DataFrame -> DataFrame operators: matching, locations, dimensions, loads and audits."""
