"""terrafoot: point-of-interest footprints from map data, as Spark jobs.

A rough PoI polygon (WKT) is corrected with building outlines and roads of a
map extract (nodes, ways, relations, building and road tables). Every lookup is
a distributed join, every measure a Spark SQL expression or aggregate, and the
order-dependent road rules run as one grouped fold per PoI.

Sub-packages:
  sources    reading, validating and writing the PoI and map tables
  functions  column expressions (WKT, areas, distances, projections) and the
             small planar kernel used inside grouped tasks
  operators  spatial joins, overlap measures, road rules, folds, buffers
  plans      whole jobs: the footprint job, its stages, reports, upserts
  streaming  the PoI stream that keeps the newest version per PoI
"""

__all__ = ["functions", "sources", "operators", "plans", "streaming"]
