"""Graph analytics on `vertex` and (src, dst) link DataFrames from any property graph."""
