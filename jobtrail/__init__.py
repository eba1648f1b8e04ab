"""jobtrail: job-board analytics on Spark.

Turns stored result and detail pages, crawl sightings and a stored postings
table into a deduplicated posting history, cleaned and geocoded places, map
layers, dashboard counts and per-subscriber alert digests.  Every operator is a
function from DataFrames to a DataFrame, so jobs compose with
``DataFrame.transform`` and run unchanged from a laptop to a cluster.
"""

DEFAULT_AS_OF = "2025-06-15"
DEFAULT_ORIGIN = "https://jobs.board.example"
