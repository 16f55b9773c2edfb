"""terraroute: terrain-aware drone delivery routing as Spark jobs.

Every public function takes DataFrames (or a SparkSession and table paths) and
returns DataFrames. Work is expressed with the DataFrame API so Catalyst can
push filters into scans, prune columns and pick join strategies; NumPy runs only
inside the tile relaxation step of the shortest-path engine, on groups whose
size is fixed by parameters rather than by the data.
"""

__all__ = ["session", "schemas"]
