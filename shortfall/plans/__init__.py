"""The planning pipeline and the queries that expose each stage."""
