"""Predefined queries over a folder of tables. Each takes (spark, folder) and returns a DataFrame.

They apply the library to the graphs, labels and keys of one deployment, defined in `deployment`.
Write queries never modify the input folder; they publish to a new path in the shared directory.
"""
