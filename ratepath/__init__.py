"""ratepath: co-rating analysis and weighted-graph path analysis as Spark
DataFrame jobs.

* ``ratepath.operators``: DataFrame-in, DataFrame-out operators (user
  histories, item pairs and co-ratings, similarities, graph relaxation).
* ``ratepath.sources``: readers and writers for the delimited text formats.
* ``ratepath.functions``: column expressions shared by the operators.
* ``ratepath.plans``: named jobs that read a folder of tables and return one
  result each.
* ``ratepath.streaming``: Structured Streaming versions of the rating jobs.
"""
