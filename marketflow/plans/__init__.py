"""Jobs: each takes a SparkSession and the folder of input tables and returns a DataFrame.

Jobs that write (history, stage, bronze, marts) do so under a fresh folder of
the session's work root, so runs never interfere with each other.
"""
