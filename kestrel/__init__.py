"""kestrel: batch and streaming analytics on Spark.

Four workloads, each a set of plain DataFrame-to-DataFrame operators plus
end-to-end jobs:

* text      - tokenising and counting words in large corpora
* readings  - weather-station temperature means, overall and as yearly series
* graph     - HTML page dumps to link graphs, PageRank and sparse algebra
* classify  - random-forest classification of wide survey checklists

Operators live in ``kestrel.operators``, column expressions in
``kestrel.functions``, readers and writers in ``kestrel.sources``, jobs over a
dataset folder in ``kestrel.plans`` and incremental jobs in
``kestrel.streaming``.
"""

__version__ = "0.1.0"
