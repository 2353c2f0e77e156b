"""postlens: Spark-native analytics for large tables of short social-media posts.

The library cleans post text, scores sentiment with three lexicon-based methods,
tracks hashtag volume, velocity and spikes, counts words, fits topic models and
builds mention graphs. Every job is a composition of DataFrame operations that
Catalyst plans and Spark executes; dictionaries are small DataFrames supplied by
the caller.

Layout:

* ``functions``  column expressions (text cleaning, time parsing, labels)
* ``operators``  DataFrame -> DataFrame transformations (trends, tokens,
  sentiment, graph, topics, approximate summaries, reports)
* ``sources``    readers and writers (landed feed, stored search responses,
  uploaded CSV files, CSV export)
* ``streaming``  Structured Streaming jobs over the landed feed
* ``plans``      end-to-end jobs that read the raw tables from a folder and
  return a result DataFrame
"""

__version__ = "0.1.0"
