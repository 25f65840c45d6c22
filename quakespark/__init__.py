"""Earthquake-feed analytics on Spark.

The package turns a message log of earthquake events (and the GeoJSON feed
documents it is published from) into clean event tables, reports, keyed
tables, streaming alerts and window statistics, magnitude models and
seismic-zone clusters.  Every step is a DataFrame-to-DataFrame function so
that the same code serves batch tables and Structured Streaming.

Layout:

* ``functions`` - column expressions (classification ladders, rounding,
  time parsing and formatting, JSON checks).
* ``sources``   - readers and writers: the message log, feed documents,
  keyed tables with upsert, JSON Lines exports.
* ``operators`` - batch operators: parsing, cleaning, dedup, reports,
  feed flattening, routing, waveform rows, log audits.
* ``streaming`` - stream events, alerts, watermarked window statistics,
  horizon dedup and the sinks that run them.
* ``models``    - magnitude regression and k-means zones.
* ``plans``     - jobs that take a folder of input tables and return the
  result of one complete job as a DataFrame.
"""

__version__ = "0.1.0"
