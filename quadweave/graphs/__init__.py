"""Property graphs as DataFrames, backed by triples or by vertex, edge and property tables."""
